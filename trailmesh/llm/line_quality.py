"""Quality filtering: label lines with a conditional random field (CRF) and filter documents by content share."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh.functions.text import once
from trailmesh.kernels.arrays import columns, expand_ranges
from trailmesh.llm import spans
from trailmesh.llm.batches import with_computed_columns, to_list_array, pack, unpack
from trailmesh.llm.chain_crf import ChainCrf
from trailmesh.llm.columns import null_to_empty
from trailmesh.llm.fitting import sample_labelled_texts

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?\"'"
REPEAT_WINDOW = 5
FEATURES = (
    "constant",
    "symbols_per_word",
    "exclamations_per_word",
    "capital_share",
    "digit_share",
    "stutter_share",
    "repeated_window_share",
    "repeats_a_line",
    "ends_a_sentence",
)
# Maximum number of lines per training passage, and number of passages concatenated into each sequence.
PASSAGE_LINES, SPLICED_PASSAGES = 2, 8


class TextMetrics:
    """Per-text `counts` and per-line `features` for a batch of texts, excluding blank lines.

    The lines of text ``i`` are ``bounds[i]`` up to ``bounds[i + 1]``. `numbers` holds their original line
    numbers within the text, and `chars` the number of code points in their words.
    """

    def __init__(self, texts: pa.Array) -> None:
        words, (data, text_offsets) = spans.words(texts), spans.to_byte_buffer(texts)
        lines = spans.find_byte_runs(data, text_offsets, data != ord("\n"))
        first_word, end_word = np.searchsorted(
            words.starts, [lines.starts, lines.stops]
        )
        has_word = end_word > first_word
        starts, stops, first_word, end_word = np.array(
            [lines.starts, lines.stops, first_word, end_word]
        )[:, has_word]
        lines = spans.Spans(data, starts, stops, np.searchsorted(starts, text_offsets))
        text_ids = lines.owners()
        n_words = end_word - first_word

        def count_bytes_per_line(mask: np.ndarray) -> np.ndarray:
            return np.diff(
                np.searchsorted(np.flatnonzero(mask), [starts, stops]), axis=0
            )[0]

        def sum_per_line(word_values: np.ndarray) -> np.ndarray:
            prefix_sums = spans.offsets_from_counts(word_values)
            return prefix_sums[end_word] - prefix_sums[first_word]

        hashes = spans.hash_with_keys(words.hashes(), words.owners())
        n_repeat_words = sum_per_line(_in_repeated_window(hashes, words))
        n_symbols = count_bytes_per_line(_character_mask(data, SYMBOLS))
        is_duplicate = (
            pd.Series(spans.hash_with_keys(lines.hashes(), text_ids))
            .duplicated()
            .to_numpy()
        )
        line_feeds = np.flatnonzero(data == ord("\n"))
        self.bounds = lines.first
        self.numbers = (
            np.searchsorted(line_feeds, starts)
            - np.searchsorted(line_feeds, text_offsets)[text_ids]
        )
        self.chars = sum_per_line(words.stops - words.starts) - count_bytes_per_line(
            ~spans.is_utf8_char_start(data)
        )
        self.counts = {
            "n_words": words.counts(),
            "word_chars": self.per_text(self.chars),
            "n_symbols": self.per_text(n_symbols),
            "n_dup_lines": self.per_text(is_duplicate),
            "n_repeat_words": self.per_text(n_repeat_words),
        }
        features = {
            "constant": np.ones(len(starts)),
            "symbols_per_word": np.minimum(n_symbols / n_words, 1),
            "exclamations_per_word": np.minimum(
                count_bytes_per_line(data == ord("!")) / n_words, 1
            ),
            "capital_share": count_bytes_per_line(spans.in_range(data, "A", "Z"))
            / self.chars,
            "digit_share": count_bytes_per_line(spans.in_range(data, "0", "9"))
            / self.chars,
            "stutter_share": sum_per_line(np.diff(hashes, prepend=np.uint64(0)) == 0)
            / n_words,
            "repeated_window_share": n_repeat_words / n_words,
            "repeats_a_line": is_duplicate,
            "ends_a_sentence": _character_mask(
                data[words.stops[end_word - 1] - 1], SENTENCE_ENDS
            ),
        }
        # Weight by length so long lines rely on their own features and short lines on neighbouring labels.
        length_weights = np.log2(1 + np.minimum(n_words, 100) / 8)
        self.features = np.column_stack(
            [features[name] * length_weights for name in FEATURES]
        )

    def per_text(self, line_values: np.ndarray) -> np.ndarray:
        return np.diff(spans.offsets_from_counts(line_values)[self.bounds])


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([data == ord(character) for character in characters])


def _in_repeated_window(hashes: np.ndarray, words: spans.Spans) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    first_word = words.first[:-1]
    window_starts = expand_ranges(
        first_word, first_word + np.maximum(words.counts() - REPEAT_WINDOW + 1, 0)
    )[1]
    window_starts = window_starts[
        pd.Series(spans.window_hashes(hashes, REPEAT_WINDOW)[window_starts])
        .duplicated(keep=False)
        .to_numpy()
    ]
    covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[window_starts + offset] = True
    return covered


def fit_line_labeller(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text: str = "text",
) -> ChainCrf:
    """Train a CRF line labeller on all lines of at most `max_examples` labelled documents.

    Lines inherit their document's label: 1 for content and 0 for boilerplate. Since no document contains
    a label transition, documents are split into short passages that are shuffled and concatenated, so the
    CRF sees transitions between the two classes. Each line is used once.
    If either class has no examples, the model labels every line as content.
    """

    def extract_features(texts: pa.Array) -> dict:
        metrics = TextMetrics(texts)
        return {
            "features": pack(metrics.features.ravel(), metrics.bounds * len(FEATURES))
        }

    examples = sample_labelled_texts(
        docs, labels, F.col(label_column).cast("int") > 0, max_examples, id_column, text
    )
    examples = with_computed_columns(
        examples, F.col("text"), "features binary", extract_features
    ).where(F.length("features") > 0)
    examples = (
        examples.select(F.xxhash64("id").alias("draw"), "label", "features")
        .toArrow()
        .sort_by("draw")
    )
    [is_content] = columns(examples, "label")
    if is_content.all() or not is_content.any():
        return ChainCrf(np.zeros(len(FEATURES)), np.zeros((2, 2)))
    features, offsets = unpack(examples["features"], np.float64)
    offsets = offsets // len(FEATURES)
    order, sequence_offsets = _splice_passages(offsets)
    features = features.reshape(-1, len(FEATURES))
    is_content = np.repeat(is_content, np.diff(offsets))
    return ChainCrf.fit(features[order], is_content[order], sequence_offsets)


def _splice_passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the texts delimited by `offsets` into shuffled passages; return the line order and sequence offsets."""
    rng = np.random.default_rng(0)
    n_lines = offsets[-1]
    split_points = np.cumsum(rng.integers(1, PASSAGE_LINES + 1, n_lines))
    split_points = np.union1d(offsets, split_points[split_points < n_lines])
    passage_order = rng.permutation(len(split_points) - 1)
    starts = spans.offsets_from_counts(np.diff(split_points)[passage_order])[
        :-1:SPLICED_PASSAGES
    ]
    return expand_ranges(split_points[passage_order], split_points[passage_order + 1])[
        1
    ], np.append(starts, n_lines)


def assess_quality(
    docs: DataFrame,
    labeller: ChainCrf,
    min_content_share: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    text: str = "text",
) -> DataFrame:
    """Add quality metrics, line labels and a pass/fail flag for each full text, without a shuffle.

    - ``n_words``, ``word_chars``: number of words, split on ASCII whitespace, and their total code points.
    - ``n_symbols``: number of characters that are in SYMBOLS.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in five-word windows that occur more than once.
    - ``base_failed``: fewer than `min_words` words, or more than `max_repeat_percent` of them in such windows.
    - ``content_lines``: zero-based indices of the lines labelled as content; see `keep_content_lines`.
    - ``content_share``: fraction of ``word_chars`` in content lines.
    - ``kept``: the base checks pass and ``content_share`` is at least `min_content_share`.

    Null or empty texts have counts of 0 and ``kept`` set to false. All rows are preserved, including
    duplicates. Existing columns with the output names are overwritten.
    """

    def assess_batch(texts: pa.Array) -> dict:
        metrics = TextMetrics(texts)
        counts = metrics.counts
        is_content = labeller.decode(metrics.features, metrics.bounds)
        content_share = metrics.per_text(metrics.chars * is_content) / np.maximum(
            counts["word_chars"], 1
        )
        n_words = counts["n_words"]
        base_failed = (n_words < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * n_words
        )
        return counts | {
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
            "content_share": content_share,
            "content_lines": to_list_array(
                np.int32(metrics.numbers[is_content]),
                spans.offsets_from_counts(is_content)[metrics.bounds],
            ),
        }

    schema = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
        base_failed boolean, kept boolean, content_share double, content_lines array<int>"""
    return with_computed_columns(docs, null_to_empty(text), schema, assess_batch)


def keep_content_lines(assessed_docs: DataFrame, text: str = "text") -> DataFrame:
    """Remove non-content lines from each text in the output of `assess_quality`."""
    split_docs = assessed_docs.withColumn(
        text, once(F.split(null_to_empty(text), "\n"))
    )
    return split_docs.withColumn(
        text, F.array_join(F.transform("content_lines", lambda i: F.col(text)[i]), "\n")
    )
