"""Seeded samples of an exact size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmesh import workspace

BITS_PER_PASS = 10


def sample_exact(
    df: DataFrame, key: str, one_in: int = 10, seed: int = 42
) -> DataFrame:
    """Sample exactly ``n // one_in`` of the n rows. The integer `key` must be unique and non-null.

    The sample depends only on the keys and the seed, not on row order or partitioning.
    """
    return df.where(_sample_predicate(df.select(key), key, one_in, seed))


def sample_numbered(
    df: DataFrame, key: str, n_rows: int, one_in: int = 10, seed: int = 42
) -> DataFrame:
    """Sample like `sample_exact` when `key` runs from 1 to `n_rows`, choosing the keys without scanning `df`."""
    return df.where(
        _sample_predicate(
            df.sparkSession.range(1, n_rows + 1).toDF(key), key, one_in, seed
        )
    )


def sample_groups(
    df: DataFrame, key: str, one_in: int = 10, seed: int = 42
) -> DataFrame:
    """Return all rows for exactly ``n // one_in`` of the n distinct, non-null values of an integer `key`."""
    df = df.where(F.isnotnull(key))
    return df.where(
        _sample_predicate(
            workspace.checkpoint(df.select(key).distinct()), key, one_in, seed
        )
    )


def _sample_predicate(keys_df: DataFrame, key: str, one_in: int, seed: int) -> Column:
    """Build a filter for the keys with the lowest seeded hashes, so applying the sample needs no shuffle.

    The hash is a bijection on 64-bit integers, so there are no ties. The hash cutoff is found by radix
    selection from the most significant bits: each pass counts the keys in at most 1,024 buckets, and
    the next pass refines only the bucket containing the cutoff.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, got {one_in}")
    key_hash = F.xxhash64(F.lit(seed).cast("long"), F.col(key).cast("long"))
    hashes = keys_df.select(key_hash.alias("draw"))
    shift, remaining = 64, None
    while True:
        shift = max(shift - BITS_PER_PASS, 0)
        hash_prefix = F.shiftright("draw", shift)
        buckets = sorted(
            hashes.groupBy(hash_prefix).agg(F.count("*"), F.max("draw")).collect()
        )
        if remaining is None:
            remaining = sum(count for _, count, _ in buckets) // one_in
        if remaining == 0:
            return F.lit(False)
        for bucket_prefix, count, max_hash in buckets:
            if count == remaining:
                return key_hash <= max_hash
            if count > remaining:
                break
            remaining -= count
        if shift == 0:
            raise ValueError(f"cannot draw an exact sample: {key} is not unique")
        hashes = hashes.where(hash_prefix == bucket_prefix)
