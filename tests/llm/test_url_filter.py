"""Tests for URL filtering. All hostnames are made up."""

import random

import pytest

from tests.llm.support import assert_agrees_with_sql, with_clashing_columns
from tests.support import collect_sorted
from trailmesh.llm import queries
from trailmesh.llm.url_filter import filter_urls, create_rule_table

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "http://planet/",
        "http://a.net?x=/en/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/x",
        "http://example.net/EN/",
        "http://example.net/en",
        "http://notexample.net/en/",
    ),
    *(
        "http://example.net:80/en/",
        "http://a@example.com/de/#x",
        "a?b=c://x.org/fr/?d://e",
        "http://É.org/fr/\n",
    ),
    *(
        "http://example.net./en/",
        "http://..net//",
        "http://" + "a." * 20_000 + "example.com/de/" + "b/" * 20_000,
    ),
]


def create_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_query_matches_reference_sql(spark, data_dir):
    pages = queries.read(spark, data_dir, "pages")
    assert_agrees_with_sql(
        queries.url_verdicts(spark, data_dir), queries.URL_VERDICTS_SQL, pages=pages
    )


def test_edge_case_urls_match_reference_sql(spark, any_limits):
    pages = create_pages_df(spark, EDGE_CASE_URLS)
    verdicts_df = filter_urls(pages, create_rule_table(spark, queries.URL_RULES))
    assert_agrees_with_sql(verdicts_df, queries.URL_VERDICTS_SQL, pages=pages)


def test_hash_prefix_collisions_are_resolved_by_full_digest(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_parts):
        labels = rng.choices("abcd", k=rng.randint(1, max_parts))
        path_chars = rng.choices("xy/", k=rng.randrange(max_parts))
        return ".".join(labels), "/" + "".join(path_chars)

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4)) for _ in range(150)
    ]
    urls = [generate_host_and_path(7) for _ in range(600)]

    def apply_rules(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        matches = [(len(h + p), len(h), verdict, h + p) for verdict, h, p in matches]
        return max(matches, default=(0, 0, "block", None))[2:]

    pages = create_pages_df(spark, [f"http://{host}{path}" for host, path in urls])
    rules_df = spark.createDataFrame(rules, "verdict string, host string, path string")
    verdicts_df = filter_urls(pages, rules_df, default="block", prefix_bytes=1)
    assert collect_sorted(verdicts_df.select("page_id", "verdict", "rule")) == [
        (n, *apply_rules(*url)) for n, url in enumerate(urls)
    ]


def test_handles_duplicate_rows_column_name_collisions_and_empty_tables(spark):
    pages = with_clashing_columns(
        create_pages_df(spark, ["http://a.net/"]), "stem", "winner", "verdict", "prefix"
    )
    edge_case_rules = [
        ("block", "NET", None),
        ("block", "net", ""),
        ("allow", None, "/"),
        (None, "a.net", "/"),
    ]
    rules_df = create_rule_table(spark, edge_case_rules)
    verdicts_df = filter_urls(pages.union(pages), rules_df)
    assert (
        collect_sorted(verdicts_df.select("stem", "winner", "rule", "verdict"))
        == [("0", "0", "net", "block")] * 2
    )
    assert collect_sorted(
        filter_urls(pages, create_rule_table(spark, [])).select("rule", "verdict")
    ) == [(None, "allow")]
    assert filter_urls(pages.limit(0), rules_df).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        filter_urls(pages, create_rule_table(spark, [("deny", "net", "/")]))
