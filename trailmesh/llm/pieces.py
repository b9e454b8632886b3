"""SentencePiece encoding and decoding, using a Viterbi search that reuses work across common prefixes."""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh.kernels.arrays import expand_ranges
from trailmesh.llm import spans
from trailmesh.llm.batches import (
    CHUNK_BYTES,
    with_computed_columns,
    chunk_ranges,
    to_list_array,
    pack,
    unpack,
    value_sizes,
)

# Bytes of text per trie. Larger values allow more reuse of repeated words and prefixes.
TRIE_BYTES = 16 << 20
# Traverse the trie in batches of this many words to limit the number of Python objects in memory.
WORDS_PER_TRAVERSAL = 20_000
MAX_CACHE_ENTRIES = 500_000
WORD_BOUNDARY_MARKER = "▁"
# Log probability of a character that needs byte fallback; lower than that of any piece.
UNKNOWN_SCORE = -100.0


@dataclass(frozen=True)
class PieceVocabulary:
    """The ``(id, score)`` of each piece, with word boundary markers stored as spaces, and the 256 byte piece ids.

    Scores are merge priorities if `merged` is true (BPE), and log probabilities otherwise (unigram).
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    merged: bool

    def __post_init__(self) -> None:
        if len(self.byte_ids) != 256 or any(
            re.search(r"[^ ] |.\n|\n.", piece, re.DOTALL) for piece in self.pieces
        ):
            raise ValueError(
                "the vocabulary needs byte fallback, and no piece may span two words or lines"
            )

    @classmethod
    def load(cls, model_file: str) -> PieceVocabulary:
        """Load a lossless SentencePiece model: one with byte fallback that does not normalise its input."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if (
            model.normalize("A  ﬁ\t")
            != f"{WORD_BOUNDARY_MARKER}A{WORD_BOUNDARY_MARKER}{WORD_BOUNDARY_MARKER}ﬁ\t"
        ):
            raise ValueError(
                f"{model_file} normalises text, so its pieces cannot be decoded exactly"
            )
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            token_id
            for token_id in ids
            if not any(check(token_id) for check in special_checks)
        ]
        pieces = {
            model.id_to_piece(token_id).replace(WORD_BOUNDARY_MARKER, " "): (
                token_id,
                model.get_score(token_id),
            )
            for token_id in regular_ids
        }
        # Merge priorities are integers; log probabilities are not.
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        return cls(pieces, tuple(filter(model.is_byte, ids)), is_bpe)

    def spellings(self) -> pa.Array:
        """Build the id-to-bytes decoding table. Control ids and a trailing sentinel map to empty bytes."""
        bytes_by_id = {
            token_id: piece.encode() for piece, (token_id, _) in self.pieces.items()
        }
        bytes_by_id |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self.byte_ids)
        }
        return pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 2)
            ],
            pa.binary(),
        )


def encode_pieces(
    docs: DataFrame, vocabulary: PieceVocabulary, text: str = "text"
) -> DataFrame:
    """Tokenize each full text, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding is lossless).

    Each task sorts the distinct pretokenized words of its rows and segments them in one trie traversal,
    with no shuffle. The ids match SentencePiece, except that a literal ``▁`` is encoded as
    bytes, so it does not decode to a space.

    Null and empty texts have no tokens and decode to an empty string. All rows are returned, including
    duplicates, and existing columns with the output names are replaced.
    """
    lattice = Lattice(vocabulary)
    decode_table = vocabulary.spellings()

    def encode(texts: pa.Array) -> dict:
        ids = encode_texts(texts, lattice)
        decoded = pa.concat_arrays(
            [
                decode_ids(ids[row : row + 256], decode_table)
                for row in range(0, len(ids), 256)
            ]
        )
        return {
            "token_ids": ids,
            "n_tokens": ids.value_lengths(),
            "round_trip": pc.equal(decoded, texts.fill_null("")),
        }

    output_schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_computed_columns(
        docs, F.col(text).cast("string"), output_schema, encode, TRIE_BYTES
    )


def decode_pieces(
    df: DataFrame, vocabulary: PieceVocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a ``text`` column, replacing it if present.

    Null lists decode to an empty string. Null, unknown and control ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    ids = F.col(token_ids).cast("array<long>")
    decode_table = vocabulary.spellings()
    return with_computed_columns(
        df, ids, "text string", lambda chunk: {"text": decode_ids(chunk, decode_table)}
    )


def encode_texts(texts: pa.Array, lattice: Lattice) -> pa.Array:
    """Encode each text as a list of ids. Texts are split and reassembled in small chunks that share one trie."""
    chunks = [
        _pretokenize(texts[rows])
        for rows in chunk_ranges(value_sizes(texts), CHUNK_BYTES)
    ]
    words = pa.concat_arrays(
        [distinct_words for _, _, distinct_words in chunks]
    ).dictionary_encode()
    order = pc.sort_indices(words.dictionary).to_numpy().astype(np.int64)
    word_batches = (
        words.dictionary.take(indices)
        for indices in np.array_split(order, len(order) // WORDS_PER_TRAVERSAL + 1)
    )
    encoded_batches = (
        lattice.walk(batch.to_pylist(), _common_prefix_lengths(batch).tolist())
        for batch in word_batches
    )
    encodings = pa.concat_arrays(
        [
            pa.array(encoded_batch, pa.large_binary())
            for encoded_batch in encoded_batches
        ]
    )

    encoding_indices = np.argsort(order)[words.indices.to_numpy()]
    encoded = []
    for codes, word_offsets, distinct_words in chunks:
        ids, offsets = unpack(encodings.take(encoding_indices[codes]), np.int32)
        encoded.append(to_list_array(ids, offsets[word_offsets]))
        encoding_indices = encoding_indices[len(distinct_words) :]
    return pa.concat_arrays(encoded)


def decode_ids(ids: pa.Array, decode_table: pa.Array) -> pa.Array:
    """Decode each list of token ids to a string."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    sentinel_id = len(decode_table) - 1
    data, offsets = spans.to_byte_buffer(
        decode_table.take(
            np.where((flat_ids >= 0) & (flat_ids < sentinel_id), flat_ids, sentinel_id)
        )
    )
    prefixed_texts = pack(
        data,
        offsets[spans.offsets_from_counts(ids.value_lengths().fill_null(0).to_numpy())],
    )
    return pa.array(
        [
            text.removeprefix(b" ").decode(errors="replace")
            for text in prefixed_texts.to_pylist()
        ],
        pa.string(),
    )


def _pretokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at boundaries that no piece can span: before a run of spaces and around a line feed.

    Returns each word's dictionary index, the offset of each text's first word, and the word dictionary.
    """
    data, offsets = spans.to_byte_buffer(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + spans.offsets_from_counts(non_empty)
    is_boundary = np.append(data == ord(" "), True)
    line_feeds = np.flatnonzero(data == ord("\n"))
    is_boundary[1:] &= data != ord(" ")
    is_boundary[offsets] = is_boundary[line_feeds] = is_boundary[line_feeds + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    words = spans.strings_from_buffer(data, boundaries).dictionary_encode()
    return (
        words.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
        words.dictionary,
    )


def _common_prefix_lengths(words: pa.Array) -> np.ndarray:
    """Count the leading characters each word shares with the previous one, which is its branching depth in the trie."""
    code_points = np.frombuffer(
        spans.to_byte_buffer(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(words).to_numpy()
    starts = spans.offsets_from_counts(lengths)[:-1]
    prefix_lengths = np.minimum(lengths, np.append(0, lengths[:-1]))
    word_ids, positions = expand_ranges(starts, starts + prefix_lengths)
    mismatch = code_points[positions] != code_points[positions - lengths[word_ids - 1]]
    np.minimum.at(
        prefix_lengths,
        word_ids[mismatch],
        positions[mismatch] - starts[word_ids[mismatch]],
    )
    return prefix_lengths


class Lattice:
    """Viterbi lattice for finding the best segmentation of each word, with cached transitions.

    A path's score is the sum of its transition scores. For a unigram vocabulary, a transition scores the
    log probability of its piece. For BPE, it scores 0 if applying the merges to the concatenation of the
    previous and current piece reproduces those two pieces, and -inf otherwise. That leaves exactly one
    valid path per word, which matches the result of applying BPE to the whole word.
    """

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.vocabulary = vocabulary
        self.beginnings = {
            piece[:end]
            for piece in vocabulary.pieces
            for end in range(1, len(piece) + 1)
        }
        self.arrivals: dict[str, tuple[str, list[tuple]]] = {}
        self.candidates: dict[str, tuple[int, str, bytes, dict[str, float]]] = {}

    def walk(
        self, sorted_words: Iterable[str], prefix_lengths: Iterable[int]
    ) -> Iterator[bytes]:
        """Yield the packed token ids of each word by traversing the trie of the words depth first.

        `stack` holds one node per character, starting at the root. Each word reuses the nodes and forward
        scores of its common prefix with the previous word, and computes only the rest. A node is a tuple of
        (forward score, last piece, that piece's ids, backpointer, longest suffix that is a piece prefix).
        """
        if (
            len(self.arrivals)
            + sum(len(transitions) for *_, transitions in self.candidates.values())
            > MAX_CACHE_ENTRIES
        ):
            self.arrivals, self.candidates = {}, {}
        stack = [(0.0, "", b"", None, "")]
        match_cache = self.arrivals
        is_bpe = self.vocabulary.merged
        for word, depth in zip(sorted_words, prefix_lengths):
            del stack[depth + 1 :]
            node = stack[-1]
            for character in word[depth:]:
                extended_suffix = node[4] + character
                suffix, candidates = match_cache.get(extended_suffix) or self._arrive(
                    extended_suffix
                )
                best_score = -math.inf
                for start_offset, piece, ids, transitions in candidates:
                    prev_node = stack[start_offset]
                    transition_score = transitions.get(prev_node[1])
                    if transition_score is None:
                        transition_score = transitions[prev_node[1]] = self._step(
                            prev_node[1], piece
                        )
                    if prev_node[0] + transition_score > best_score:
                        best_score = prev_node[0] + transition_score
                        node = (best_score, piece, ids, prev_node, suffix)
                        if is_bpe:
                            break
                stack.append(node)
            path = []
            while node:
                path.append(node[2])
                node = node[3]
            yield b"".join(path[::-1])

    def _arrive(self, text: str) -> tuple[str, list[tuple]]:
        """Cache and return the longest suffix that is a piece prefix, and the pieces ending `text`, longest first."""
        suffixes = [text[start:] for start in range(len(text))]
        candidates = [
            self._candidate(suffix)
            for suffix in suffixes
            if suffix in self.vocabulary.pieces or len(suffix) == 1
        ]
        self.arrivals[text] = (
            next((suffix for suffix in suffixes if suffix in self.beginnings), ""),
            candidates,
        )
        return self.arrivals[text]

    def _candidate(self, piece: str) -> tuple:
        """Return (negative start offset, text, packed ids, transition cache) for a piece or unknown character."""
        if piece not in self.candidates:
            entry = self.vocabulary.pieces.get(piece)
            ids = (
                entry[:1]
                if entry
                else [self.vocabulary.byte_ids[byte] for byte in piece.encode()]
            )
            self.candidates[piece] = (
                -len(piece),
                piece,
                struct.pack(f"{len(ids)}i", *ids),
                {},
            )
        return self.candidates[piece]

    def _step(self, prev_piece: str, piece: str) -> float:
        pieces = self.vocabulary.pieces
        if not self.vocabulary.merged:
            return pieces[piece][1] if piece in pieces else UNKNOWN_SCORE
        symbols = list(prev_piece + piece)
        boundary = len(prev_piece)
        while True:
            best_score, merge_index = -math.inf, 0
            for i in range(1, len(symbols)):
                entry = pieces.get(symbols[i - 1] + symbols[i])
                if entry and entry[1] > best_score:
                    best_score, merge_index = entry[1], i
            if not merge_index or merge_index == boundary:
                return 0.0 if not merge_index and symbols[-1] == piece else -math.inf
            symbols[merge_index - 1 : merge_index + 1] = [
                symbols[merge_index - 1] + symbols[merge_index]
            ]
            boundary -= merge_index < boundary
