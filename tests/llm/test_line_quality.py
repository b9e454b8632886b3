import random
from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted
from trailmesh.llm import queries, spans
from trailmesh.llm.chain_crf import ChainCrf
from trailmesh.llm.columns import in_fold
from trailmesh.llm.line_quality import (
    keep_content_lines,
    fit_line_labeller,
    assess_quality,
)
from trailmesh.llm.sequences import PackedSequences

# Synthetic navigation boilerplate.
MENU = "products | services | downloads | careers | contact | privacy | imprint"


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return [queries.read(spark, data_dir, name) for name in ("documents", "labels")]


@pytest.fixture(scope="module")
def labeller(tables):
    return fit_line_labeller(tables[0], tables[1].where(~in_fold(0, 3)))


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = spans.offsets_from_counts(rng.integers(0, 7, 40))
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(offsets[-1], 3))
    expected_labels, expected_marginals = [], []
    for emissions in np.split(features @ crf.weights, offsets[1:-1]):
        paths = np.array(list(product([0, 1], repeat=len(emissions))), int)
        potentials = np.exp(
            paths @ emissions + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected_labels += list(paths[potentials.argmax()])
        expected_marginals += list(potentials @ paths / potentials.sum())
    assert crf.decode(features, offsets).tolist() == expected_labels
    layout = PackedSequences(offsets)
    actual_marginals, _ = crf.expectations(features[layout.order], layout)
    assert actual_marginals[:, 1] == pytest.approx(
        np.array(expected_marginals)[layout.order]
    )


def test_query_matches_reference_sql(spark, data_dir, tables):
    assert_agrees_with_sql(
        queries.quality_verdicts(spark, data_dir),
        queries.QUALITY_COUNTS_SQL,
        documents=tables[0],
    )


def test_edge_case_texts_match_reference_sql(spark, labeller):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 5_000)]
    texts += [
        "a\na\r\na\n \n \n\na",
        "a b c d e " * 2 + "f " * 40,
        "w " * 6,
        "#*$ %&|<> @",
    ]
    docs = documents(
        spark, texts + ["".join(rng.choices("ab \n", k=80)) for _ in range(100)]
    )
    assert_agrees_with_sql(
        assess_quality(docs, labeller), queries.QUALITY_COUNTS_SQL, documents=docs
    )


def test_held_out_predictions_match_labels(tables, labeller):
    quality_df = (
        assess_quality(tables[0].where(in_fold(0, 3)), labeller)
        .where("n_words >= 10")
        .join(tables[1], "doc_id")
    )
    keep_rates = dict(
        quality_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_content_line_ratio_determines_kept_flag(spark, labeller):
    line = generate_text(random.Random(1), 30).replace("\n", " ")
    menus = "\n".join(MENU.replace(" |", f"{suffix} |") for suffix in "abcdefgh")
    quality_df = assess_quality(
        documents(spark, [f"{MENU}\n\n{line}\n{MENU.upper()}", f"{line}\n{menus}"]),
        labeller,
    )
    result_df = keep_content_lines(quality_df).select(
        "doc_id", "base_failed", "kept", "content_lines", "text"
    )
    assert collect_sorted(result_df) == [
        (0, False, True, [2], line),
        (1, False, False, [0], line),
    ]


def test_training_includes_headers_and_footers(spark):
    body = "\n".join(
        generate_text(random.Random(seed), 20).replace("\n", " ") for seed in range(4)
    )
    docs = documents(spark, [f"{MENU}\n{body}\n{MENU.upper()}", body, body, body] * 20)
    labels = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(80)], "doc_id long, quality int"
    )
    quality_df = assess_quality(
        docs.where("doc_id < 2"), fit_line_labeller(docs, labels)
    )
    assert collect_sorted(quality_df.select("doc_id", "content_lines")) == [
        (0, [1, 2, 3, 4]),
        (1, [0, 1, 2, 3]),
    ]


def test_falls_back_to_base_rules_without_labels(spark):
    docs = documents(spark, [(None, None), (1, MENU), (1, MENU), (2, "")])
    docs = with_clashing_columns(docs, "kept", "N_WORDS", "label", "id", "features")
    labels = spark.createDataFrame(
        [(1, None), (None, 0), (2, 0), (2, 1)], "doc_id long, quality int"
    )
    for train_labels in (labels, labels.limit(0)):
        quality_df = assess_quality(
            docs, model := fit_line_labeller(docs, train_labels)
        )
        assert collect_sorted(quality_df.select("n_words", "kept")) == [
            (0, False),
            (0, False),
            (13, True),
            (13, True),
        ]
    assert assess_quality(docs.limit(0), model).collect() == []
