import os
import random
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import collect_sorted
from trailmesh.llm import queries
from trailmesh.llm.pieces import (
    Lattice,
    PieceVocabulary,
    decode_ids,
    decode_pieces,
    encode_pieces,
    encode_texts,
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_piece_vocabulary()


@pytest.fixture(scope="module")
def lattice(vocabulary):
    return Lattice(vocabulary)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    )


TEXTS = st.text("aeinrst  \n\r.;-=") | st.text(
    st.characters(codec="utf-8", exclude_characters="▁")
)


@given(st.lists(TEXTS, min_size=1))
@settings(deadline=None, max_examples=300)
def test_encode_texts_matches_sentencepiece(lattice, library, texts):
    assert encode_texts(pa.array(texts), lattice).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_query_token_ids_match_sentencepiece(spark, data_dir, library):
    rows = (
        queries.piece_encodings(spark, data_dir)
        .join(queries.read(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert [row.token_ids for row in rows] == library.encode(
        [row.text for row in rows], num_threads=1
    )
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_unigram_encoding_selects_most_likely_segmentation():
    rng = random.Random(0)
    tokens = sorted(
        {
            " ",
            "a",
            "b",
            " a",
            " ab",
            *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)),
        }
    )
    pieces = {token: (256 + i, rng.uniform(-9, -1)) for i, token in enumerate(tokens)}
    vocabulary = PieceVocabulary(pieces, tuple(range(256)), merged=False)

    @cache
    def best_score(text):
        return max(
            (
                pieces[token][1] + best_score(text[len(token) :])
                for token in tokens
                if text.startswith(token)
            ),
            default=0,
        )

    texts = ["".join(rng.choices("aab ", k=rng.randint(1, 30))) for _ in range(300)]
    encoded = encode_texts(pa.array([*texts, "aéb"]), Lattice(vocabulary))
    scores = [
        sum(pieces[tokens[token_id - 256]][1] for token_id in ids)
        for ids in encoded.to_pylist()[:-1]
    ]
    assert scores == pytest.approx([best_score(f" {text}") for text in texts])
    assert decode_ids(encoded, vocabulary.spellings()).to_pylist() == [*texts, "aéb"]


def test_edge_case_texts_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        " lead and trail ",
        "a▁b",
        "<s></s><unk><0x41>",
        "same",
        (None, "same"),
        (None, "same"),
    ]
    docs = with_clashing_columns(documents(spark, texts), "token_ids", "n_tokens")
    encoded_df = encode_pieces(docs, vocabulary).withColumnRenamed("text", "original")
    rows = decode_pieces(encoded_df, vocabulary).collect()
    assert len(rows) == len(texts) and all(
        row.round_trip and row.text == (row.original or "") for row in rows
    )
    assert encode_pieces(docs.limit(0), vocabulary).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    [word_id], invalid_byte_id = library.encode("word"), library.piece_to_id("<0xFF>")
    rows = [
        (0, None),
        (1, []),
        (2, [1, word_id, None, -5, 10**9, 2]),
        (3, [word_id, invalid_byte_id]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "n int, token_ids array<long>"), vocabulary
    )
    assert collect_sorted(decoded_df.select("n", "text")) == [
        (0, ""),
        (1, ""),
        (2, "word"),
        (3, "word\ufffd"),
    ]


def test_rejects_pieces_that_span_words():
    with pytest.raises(ValueError, match="span"):
        PieceVocabulary({"a b": (256, -1.0)}, tuple(range(256)), merged=False)
