"""URL allowlist and blocklist filtering by hash prefix, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.llm.columns import lower_ascii, null_to_empty, unique_column_name
from trailmesh.operators import skew

VERDICTS = ("allow", "block")
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame for `filter_urls` from a short list of ``(verdict, host, path)`` tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    url: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule`` and the ``verdict``.

    `rules` has ``verdict``, ``host`` and ``path`` and may be of any size. A rule matches URLs on its host
    or any subdomain whose path starts with the rule's path. The longest rule takes precedence, then the
    longer host, then block over allow. If no rule matches, ``rule`` is null and the verdict is `default`.

    Each URL is expanded into every host suffix and path prefix that could match a rule. These
    expressions are joined to the rules on the first `prefix_bytes` of their SHA-256, and matches are
    verified against the full digest. URLs are truncated to the rules' maximum host depth and path length
    and deduplicated before expansion, so a hot site adds no extra expansion cost.

    The host is everything between the first ``://`` and the path, with ASCII letters lowercased. A null
    URL, or one without ``://``, has an empty host and path. Rules without a host or verdict are ignored,
    and a null path is treated as empty. All rows are preserved, including duplicates. Existing columns
    with the output names are overwritten.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"need a default out of {VERDICTS} and 1 to 7 prefix bytes, got {default}, {prefix_bytes}"
        )
    rules = workspace.stage(_hash_rules(rules, prefix_bytes))
    host_depths, path_lengths, no_slash_lengths, verdict_checks = rules.select(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
        F.collect_set(F.when(~F.col("path").endswith("/"), F.length("path"))),
        F.collect_set(F.col("verdict").isin(*VERDICTS)),
    ).first()
    if not all(verdict_checks):
        raise ValueError(f"a rule's verdict must be one of {VERDICTS}")

    host, path = (
        F.regexp_extract(null_to_empty(url), HOST_AND_PATH, group) for group in (1, 2)
    )
    key_column = unique_column_name(pages, "stem")
    match_column = unique_column_name(pages, "winner")
    pages = pages.withColumns({"host": lower_ascii(host), "path": path}).withColumn(
        key_column,
        F.struct(
            F.substring_index("host", ".", -max(host_depths, default=0)).alias("host"),
            F.substring("path", 1, max(path_lengths, default=0)).alias("path"),
        ),
    )
    url_keys = pages.select(F.col(key_column).alias("stem")).distinct()
    expressions = workspace.stage(
        _url_expression_digests(
            url_keys, host_depths, path_lengths, no_slash_lengths, prefix_bytes
        )
    )
    matches = skew.join(expressions, rules, ["prefix"]).where("digest = rule_digest")
    precedence = F.struct(F.length("rule"), F.length("host"), "verdict", "rule")
    best_matches = workspace.stage(
        matches.groupBy("stem").agg(F.max(precedence)).toDF(key_column, match_column)
    )

    joined = skew.join(pages, best_matches, [key_column], "left")
    output_columns = {
        "rule": F.col(match_column).rule,
        "verdict": F.coalesce(F.col(match_column).verdict, F.lit(default)),
    }
    return joined.withColumns(output_columns).drop(key_column, match_column)


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    rules = rules.where("host <> '' AND verdict IS NOT NULL")
    rules = rules.select(
        "verdict",
        lower_ascii(F.col("host")).alias("host"),
        null_to_empty("path").alias("path"),
    ).distinct()
    digest = _digest(F.col("host"), F.col("path"))
    return rules.withColumns(
        {
            "rule": F.concat("host", "path"),
            "rule_digest": digest,
            "prefix": _prefix(digest, prefix_bytes),
        }
    )


def _url_expression_digests(
    url_keys: DataFrame,
    host_depths: list[int],
    path_lengths: list[int],
    no_slash_lengths: list[int],
    prefix_bytes: int,
) -> DataFrame:
    """Hash each combination of host suffix and path prefix whose depth and length occur in the rules.

    A path prefix must have a trailing slash unless its length is in `no_slash_lengths`.
    """
    host = F.col("stem.host")
    path = F.col("stem.path")
    counts = F.lit([-depth for depth in host_depths]).cast("array<int>")
    suffixes = F.transform(
        counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), count),
    )
    prefixes = F.transform(
        F.lit(path_lengths).cast("array<int>"), lambda n: F.left(path, n)
    )
    prefixes = F.filter(
        prefixes,
        lambda prefix: prefix.endswith("/") | F.length(prefix).isin(no_slash_lengths),
    )
    expanded = url_keys.withColumn("host", F.explode(F.array_distinct(suffixes)))
    expanded = expanded.withColumn("path", F.explode(F.array_distinct(prefixes)))
    digests = expanded.select(
        "stem", _digest(F.col("host"), F.col("path")).alias("digest")
    )
    return digests.withColumn("prefix", _prefix(F.col("digest"), prefix_bytes))


def _digest(host: Column, path: Column) -> Column:
    # "?" is an unambiguous separator because it cannot occur in a URL's host or path.
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _prefix(digest: Column, n_bytes: int) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, n_bytes)), 16, 10).cast("long")
