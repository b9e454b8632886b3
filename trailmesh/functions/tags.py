"""Column expressions for POI ``tags``, which are comma-separated ``key=value`` pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tags_contain(substring: str) -> Column:
    """Match a case-sensitive substring, so ``amenity=cafe`` also matches ``disused:amenity=cafe``."""
    return F.col("tags").contains(substring)


def tag_key(tag: str) -> Column:
    """Extract the key before the first ``=``; null if the key is empty or there is no ``=``."""
    return F.expr(f"nullif(trim(left({tag}, instr({tag}, '=') - 1)), '')")


def tag_value(tag: str) -> Column:
    return F.expr(f"trim(substring({tag}, instr({tag}, '=') + 1))")


def normalized_name() -> Column:
    """Return the first ``name=`` tag's value, trimmed and lowercased; null if missing or empty."""
    return F.expr(
        "nullif(lower(trim(regexp_extract(tags, '(?:^|,)name=([^,]*)', 1))), '')"
    )
