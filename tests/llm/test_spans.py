"""Test the array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_words
from trailmesh.llm import spans
from trailmesh.llm.batches import chunk_ranges, pack, unpack

TEXTS = st.lists(st.none() | st.text("ab \n\t\x00é😀\x85", max_size=40), max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_word_spans_and_hashes_match_python_tokenization(texts):
    words = spans.words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    codes, distinct_words = words.distinct()
    assert distinct_words.take(codes).to_pylist() == expected
    assert words.counts().tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_hashes_depend_on_every_byte_and_its_position():
    base = "abcdefgh" + "12345678" + "ABCDEFGH" + "xyz"
    variants = [base[:i] + "_" + base[i + 1 :] for i in range(len(base))]
    variants += [base, base + "\x00", base[:8] + base[16:24] + base[8:16] + "xyz"]
    assert len(set(spans.words(pa.array(variants)).hashes().tolist())) == len(variants)


@given(st.lists(st.integers(0, 30), max_size=30))
def test_chunks_cover_all_rows_within_size_limit(sizes):
    chunks = [
        sizes[row_slice] for row_slice in chunk_ranges(np.array(sizes, np.int64), 20)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk) <= 20 or len(chunk) == 1 for chunk in chunks)


def test_pack_unpack_round_trip():
    values, offsets = unpack(
        pack(np.arange(6, dtype=np.uint16), [0, 2, 2, 6])[1:], np.uint16
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 4])
