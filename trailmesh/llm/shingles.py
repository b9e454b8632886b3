"""Word shingling and prefix-filter blocking, which guarantees that similar texts share a block.

Given a global ordering of shingles, the first shingle shared by two sufficiently similar sets falls in
a short prefix of both. Shingles are ordered rarest first, using exact corpus counts, so common passages
sort last and generate no candidate pairs. A shingle's *anchor* is one of the texts that contain it.
Each text is assigned to the anchor's block for each of its prefix shingles. Near-duplicates mostly
share anchors, so they fall into few blocks, and a text with enough unique shingles falls into none.

Counting shuffles about five bytes per shingle. Texts are split into shards, each shard sends each bucket
one packed row of its distinct shingles for that bucket, and the bucket returns ranks for the shared ones.
A shingle takes one entry per shard, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.kernels.arrays import columns, expand_ranges
from trailmesh.llm import spans
from trailmesh.llm.batches import iter_chunks, to_list_array, pack, unpack
from trailmesh.operators.cogroup import map_cogroups

SHARD_BYTES = 4 << 20
# Bytes of input text per shingle bucket.
BUCKET_BYTES = 12 << 20
# A shingle's rank packs its log2 frequency into the high bits and its anchor into this many low bits.
ANCHOR_BITS = 55

SHARD = """doc_ids array<long>, digests array<binary>, sizes array<long>, repeat_slots binary, repeat_holders binary,
    requests array<struct<bucket: long, first_slot: long, keys: binary, counts: binary, holders: binary>>"""
ANSWER = "shard long, slots binary, holders binary, ranks binary"
MEMBERSHIP = "digest binary, size long, block long, leads boolean"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets of each text's distinct `width`-word shingles. A shorter text is one shingle."""
    words = spans.words(pc.ascii_lower(texts))
    n_words = words.counts()
    starts = words.first[:-1] + width * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.starts) + width * len(texts), np.uint64)
    padded_hashes[expand_ranges(starts, starts + n_words)[1]] = words.hashes()
    text_ids, positions = expand_ranges(
        starts, starts + np.maximum(n_words - width + 1, n_words > 0)
    )
    hashes = spans.window_hashes(padded_hashes, width)[positions]
    is_first = (
        ~pd.Series(spans.hash_with_keys(hashes, text_ids)).duplicated().to_numpy()
    )
    return hashes[is_first], spans.offsets_from_counts(
        np.bincount(text_ids[is_first], minlength=len(texts))
    )


def shard_texts(texts: DataFrame, width: int) -> DataFrame:
    """Build and stage shards from (``doc_id``, ``digest``, ``text``) rows. Staging also keeps shard ids stable."""
    n_buckets = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // BUCKET_BYTES + 1

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_shard(chunk, width, n_buckets)
            for chunk in iter_chunks(batches, "text", SHARD_BYTES)
        )

    shards = texts.mapInArrow(build_shards, SHARD).withColumn(
        "shard", F.monotonically_increasing_id()
    )
    return workspace.stage(shards, bulky=True)


def set_sizes(shards: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``digest`` and shingle set ``size`` of every text in the shards."""
    return shards.select(F.inline(F.arrays_zip("doc_ids", "digests", "sizes"))).toDF(
        "doc_id", "digest", "size"
    )


def block_memberships(shards: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign distinct texts to blocks. Two similar texts share a ``block`` where ``leads`` is true for the smaller."""
    responses = (
        shards.select("shard", F.inline("requests"))
        .groupBy("bucket")
        .applyInArrow(_rank_shared_shingles, ANSWER)
    )
    memberships = map_cogroups(
        shards.drop("doc_ids", "requests"),
        responses,
        ["shard"],
        lambda s, r: _prefix_filter_blocks(s, r, threshold),
        MEMBERSHIP,
    )
    return memberships.groupBy("digest", "size", "block").agg(
        F.max("leads").alias("leads")
    )


def _build_shard(chunk: pa.RecordBatch, width: int, n_buckets: int) -> pa.RecordBatch:
    """Assign slots to distinct shingles in bucket order. Requests hold first occurrences; repeats stay in the shard."""
    hashes, offsets = shingle_sets(chunk["text"], width)
    text_ids = spans.group_ids_from_offsets(offsets).astype(np.uint16)
    codes, distinct_hashes = pd.factorize(hashes)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    buckets = ((distinct_hashes >> 32) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    slots = np.empty(len(order), np.uint32)
    slots[order] = np.arange(len(order))
    buckets = buckets[order]
    bucket_offsets = np.append(spans.run_starts(buckets), len(order))
    # Shingles that collide on bucket and key count as one. This changes their rank but causes no false negatives.
    payload = {
        "keys": distinct_hashes.astype(np.uint32),
        "counts": np.bincount(codes).astype(np.uint16),
        "holders": text_ids[is_first],
    }
    requests = {
        "bucket": buckets[bucket_offsets[:-1]].astype(np.int64),
        "first_slot": bucket_offsets[:-1],
    }
    requests |= {
        name: pack(values[order], bucket_offsets) for name, values in payload.items()
    }
    chunk_offsets = [0, len(chunk)]
    repeat_offsets = [0, len(codes) - len(order)]
    return pa.record_batch(
        {
            "doc_ids": to_list_array(chunk["doc_id"], chunk_offsets),
            "digests": to_list_array(chunk["digest"], chunk_offsets),
            "sizes": to_list_array(np.diff(offsets), chunk_offsets),
            "repeat_slots": pack(slots[codes[~is_first]], repeat_offsets),
            "repeat_holders": pack(text_ids[~is_first], repeat_offsets),
            "requests": to_list_array(
                pa.record_batch(requests).to_struct_array(),
                [0, len(bucket_offsets) - 1],
            ),
        }
    )


def _rank_shared_shingles(requests: pa.Table) -> pa.Table:
    """Rank the shingles in one bucket that occur in multiple texts, returning one row per shard."""
    shard, first_slot = columns(requests, "shard", "first_slot")
    keys, offsets = unpack(requests["keys"], np.uint32)
    codes = pd.factorize(keys)[0]
    frequencies = np.bincount(codes, unpack(requests["counts"], np.uint16)[0])
    shared = np.flatnonzero((frequencies > 1)[codes])
    shared_offsets = np.searchsorted(shared, offsets)
    request_ids = spans.group_ids_from_offsets(shared_offsets)
    codes = codes[shared]
    text_ids = unpack(requests["holders"], np.uint16)[0][shared]

    hashed_ids = spans.mix64(
        spans.hash_with_keys(
            spans.mix64(shard.astype(np.uint64))[request_ids], text_ids
        )
    ) >> (64 - ANCHOR_BITS)
    anchors = np.full(len(frequencies), 1 << ANCHOR_BITS)
    np.minimum.at(anchors, codes, hashed_ids.astype(np.int64))
    log_frequencies = np.ceil(np.log2(frequencies[codes])).astype(np.int64)
    return pa.table(
        {
            "shard": shard,
            "slots": pack(
                (shared - offsets[request_ids] + first_slot[request_ids]).astype(
                    np.uint32
                ),
                shared_offsets,
            ),
            "holders": pack(text_ids, shared_offsets),
            "ranks": pack(
                log_frequencies << ANCHOR_BITS | anchors[codes], shared_offsets
            ),
        }
    )


def _prefix_filter_blocks(
    shard: pa.Table, responses: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return the anchor blocks of each text's prefix: positions where enough shingles remain to meet `threshold`."""
    slots = unpack(responses["slots"], np.uint32)[0]
    ranks = unpack(responses["ranks"], np.int64)[0]
    ranks = np.append(
        ranks,
        ranks[pd.Index(slots).get_indexer(unpack(shard["repeat_slots"], np.uint32)[0])],
    )
    text_ids = np.append(
        unpack(responses["holders"], np.uint16)[0],
        unpack(shard["repeat_holders"], np.uint16)[0],
    )
    order = np.lexsort([ranks, text_ids])
    text_ids, ranks = text_ids[order], ranks[order]

    starts = spans.run_starts(text_ids, ranks)
    n_remaining = np.searchsorted(text_ids, text_ids[starts], "right") - starts
    sizes = shard["sizes"][0].values.to_numpy()[text_ids[starts]]
    numerator, denominator = threshold.as_integer_ratio()
    in_prefix = n_remaining * denominator >= sizes * numerator
    return pa.table(
        {
            "digest": shard["digests"][0].values.take(text_ids[starts][in_prefix]),
            "size": sizes[in_prefix],
            "block": ranks[starts][in_prefix] % (1 << ANCHOR_BITS),
            "leads": (n_remaining * (denominator + numerator) >= 2 * sizes * numerator)[
                in_prefix
            ],
        }
    )
