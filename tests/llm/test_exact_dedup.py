import re

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    documents,
    with_clashing_columns,
)
from tests.support import collect_sorted
from trailmesh.llm import queries
from trailmesh.llm.exact_dedup import DigestIndex, text_digest, unseen


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "index"), n_buckets=3)


def test_query_matches_reference_sql(spark, data_dir):
    docs = queries.read(spark, data_dir, "documents")
    assert_agrees_with_sql(
        queries.exact_copies(spark, data_dir), queries.EXACT_COPIES_SQL, documents=docs
    )


@pytest.mark.parametrize("waves", [1, 3])
def test_edge_case_texts_match_reference_sql_for_any_wave_count(spark, index, waves):
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "ONE",
            "Éa",
            "éa",
            "ÉA",
            "x" * 69_999 + "y",
        ],
    )
    assert_agrees_with_sql(
        index.add(docs, waves), queries.EXACT_COPIES_SQL, documents=docs
    )


def test_index_deduplicates_across_sessions(spark, index):
    index.add(documents(spark, [(1, "old"), (2, "OLD")]))
    new_session = spark.newSession()
    reopened_index = DigestIndex(new_session, index.path)
    batch_df = documents(new_session, [(7, "Old"), (8, "new"), (9, "new")])
    for _ in range(2):
        result_df = reopened_index.add(batch_df).select("doc_id", "keep_id", "kept")
        assert collect_sorted(result_df) == [(7, 2, False), (8, 9, False), (9, 9, True)]
    assert spark.read.parquet(index.path).count() == 2
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, index.path, n_buckets=5)


def test_index_is_bucketed_sorted_and_joined_without_shuffle(
    spark, index, tmp_path, capsys
):
    docs = documents(spark, [f"text {i}" for i in range(200)])
    index.add(docs)
    buckets = [
        pq.read_table(path)["text_sha256"].to_pylist()
        for path in (tmp_path / "index").glob("part-*")
    ]
    assert len(buckets) == 3 and all(digests == sorted(digests) for digests in buckets)
    with index.table() as table_name:
        unseen(
            docs.select(text_digest().alias("text_sha256")), spark.table(table_name)
        ).explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_keeps_one_row_per_duplicate_group_and_ranks_null_ids_last(spark, index):
    docs = documents(
        spark,
        [(5, "a"), (5, "a"), (5, "A"), (None, "a"), (None, "b"), (None, "b"), (5, "c")],
    )
    docs = with_clashing_columns(docs, "key", "place", "serial", "kept", "text_sha256")
    assert collect_sorted(
        index.add(docs, waves=2).where("kept").select("doc_id", "group_size")
    ) == [(None, 2), (5, 1), (5, 4)]
    deduped_df = index.deduplicate(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df.selectExpr("doc_id", "lower(text)", "key")) == [
        (None, "b", None),
        (5, "a", "5"),
        (5, "c", "5"),
    ]


def test_handles_skewed_text_distribution(spark, index):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    counts_df = index.add(docs).groupBy("group_size", "kept").count()
    assert collect_sorted(counts_df) == [
        (1, True, 20_000),
        (10_000, False, 9_999),
        (10_000, True, 1),
    ]


def test_handles_empty_input(spark, index):
    assert index.add(documents(spark, []), waves=2).collect() == []
