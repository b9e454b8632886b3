import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_sorted
from trailmesh.llm import queries
from trailmesh.llm.mixing import SourceSizes, mix_sources

MAX_LENGTH = 50


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = "CASE WHEN id < 4000 THEN 'web' WHEN id < 4700 THEN 'books' WHEN id < 4950 THEN 'code' END AS source"
    return spark.range(5000).selectExpr(
        "id AS doc_id", source_expr, f"1 + pmod(hash(id), {MAX_LENGTH}) AS size"
    )


def test_exponent_reaches_target_entropy_unless_limited_by_max_epochs():
    sizes = SourceSizes({1000: 1, 100: 2, 10: 1})
    exponent = sizes.exponent_for(0.9, max_epochs=100, budget_share=1)
    weights = [size**exponent for size in (1000, 100, 100, 10)]
    assert -sum(
        w / sum(weights) * math.log(w / sum(weights), 4) for w in weights
    ) == pytest.approx(0.9)
    constrained = sizes.exponent_for(0.9, max_epochs=3, budget_share=1)
    assert constrained > exponent
    assert 1210 * 10**constrained / sum(
        size**constrained for size in (1000, 100, 100, 10)
    ) / 10 == pytest.approx(3)
    assert (
        sizes.exponent_for(0.1, 4, 1) == SourceSizes({7: 1}).exponent_for(1, 4, 1) == 1
    )


@pytest.mark.parametrize("max_epochs", [2.5, 50])
def test_each_source_is_sampled_evenly_up_to_its_quota(corpus, max_epochs):
    samples = mix_sources(
        corpus, 1.0, 0.9, max_epochs, block_tokens=300, tokens=F.col("size")
    ).collect()
    docs = corpus.collect()
    sample_counts = Counter(row.doc_id for row in samples)
    exponent = samples[0].exponent
    totals = {
        name: sum(doc.size for doc in docs if doc.source == name)
        for name in ("web", "books", "code", None)
    }
    assert 0 < exponent < 1 and len(
        {(row.doc_id, row.epoch) for row in samples}
    ) == len(samples)
    for source, total in totals.items():
        quota = (
            sum(totals.values())
            * total**exponent
            / sum(size**exponent for size in totals.values())
        )
        source_rows = [row for row in samples if row.source == source]
        assert (
            quota - MAX_LENGTH - 1
            <= sum(row.n_tokens for row in source_rows)
            <= min(quota + 1, max_epochs * total)
        )
        assert {sample_counts[doc.doc_id] for doc in docs if doc.source == source} <= {
            quota // total,
            quota // total + 1,
        }
        assert sum(
            row.n_tokens for row in source_rows if row.position < 0.5
        ) == pytest.approx(quota / 2, abs=400)


def test_sampling_depends_on_seed_but_not_on_query_plan(corpus, configure):
    def collect_sample(docs, seed):
        return collect_sorted(
            mix_sources(docs, block_tokens=500, seed=seed, tokens=F.col("size"))
        )

    baseline = collect_sample(corpus, 1)
    reseeded = collect_sample(corpus, 2)
    configure("spark.trailmesh.broadcastBytes", 0)
    assert baseline == collect_sample(corpus.repartition(5), 1) != reseeded


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (50, "twice"), (50, "twice")]
    docs = with_clashing_columns(
        documents(spark, rows), "item", "key", "plan", "weight", "tokens"
    )
    mixed_df = mix_sources(docs, budget_share=2)
    expected = [
        (doc_id, len(split_words(text)), 1.0)
        for doc_id, text in rows
        if split_words(text)
    ] * 2
    assert Counter(
        collect_sorted(mixed_df.select("doc_id", "n_tokens", "weight"))
    ) == Counter(expected)
    assert mixed_df.where("NOT item <=> string(doc_id) OR NOT plan <=> key").isEmpty()
    assert (
        mix_sources(documents(spark, [])).collect()
        == mix_sources(documents(spark, [None, ""])).collect()
        == []
    )


def test_query_fills_token_budget_without_python_udfs(spark, data_dir, capsys):
    mixed_df = queries.source_mixture(spark, data_dir)
    total_tokens = sum(
        len(split_words(row.text))
        for row in queries.read(spark, data_dir, "documents").collect()
    )
    assert (
        0.75 * total_tokens
        < mixed_df.agg(F.sum("n_tokens")).first()[0]
        <= 0.8 * total_tokens + 20
    )
    mixed_df.explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)
