import random
import string

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted
from trailmesh.llm import queries
from trailmesh.llm.fitting import sigmoid
from trailmesh.llm.toxicity import (
    L1_PENALTY,
    Examples,
    fit_toxicity,
    risk_gradient,
    score_toxicity,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Insults made up for the test.
INSULTS = ["grobnik", "zlurfhead", "vexwit"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus in which every fifth document is toxic."""
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 30)} {rng.choice(INSULTS) * (n % 5 == 0)} {generate_text(rng, 10)}"
        for n in range(1000)
    ]
    return with_clashing_columns(
        documents(spark, texts), "score", "id", "label", "cues"
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels_df = spark.createDataFrame(
        [*((n, 1) for n in range(0, 400, 5)), (0, 1), (None, 1), (3, None)],
        LABEL_SCHEMA,
    )
    return fit_toxicity(corpus, labels_df, prior=0.2, max_unlabelled=600)


def test_detects_unlabelled_toxic_texts_from_positive_labels_only(corpus, model):
    flagged_df = score_toxicity(corpus, model).where("predicted = 1")
    assert collect_sorted(flagged_df.select("doc_id")) == [
        (n,) for n in range(0, 1000, 5)
    ]


def random_words(n_words):
    rng = random.Random(0)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(n_words)
    )


def test_learns_rare_insult_among_many_frequent_words(spark):
    filler = random_words(60_000)
    docs = documents(spark, [INSULTS[0]] * 5 + [filler] * 20 + ["harmless"] * 200)
    model = fit_toxicity(
        docs,
        spark.createDataFrame([(n, 1) for n in range(11)], LABEL_SCHEMA),
        prior=11 / 225,
    )
    assert collect_sorted(
        score_toxicity(docs, model).where("predicted = 1").select("doc_id")
    ) == [(n,) for n in range(5)]


def test_retains_all_predictive_features(spark):
    docs = documents(spark, [random_words(4_000)] * 5 + ["harmless"] * 95)
    model = fit_toxicity(
        docs,
        spark.createDataFrame([(n, 1) for n in range(5)], LABEL_SCHEMA),
        prior=0.05,
    )
    assert len(model.cues) == len(
        {word[:n] for word in random_words(4_000).split() for n in range(4, 10)}
    )


def test_held_out_accuracy(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).where("held_out")
    labelled_df = scored_df.join(queries.read(spark, large_dir, "labels"), "doc_id")
    positive_rates = dict(labelled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02


@pytest.mark.parametrize("prior, clipped", [(0.2, False), (0.9, True)])
def test_non_negative_risk_gradient_matches_finite_differences(prior, clipped):
    positive = Examples(np.array([0, 0, 1]), np.array([0, 1, 3]), np.array([100, 900]))
    unlabelled = Examples(
        np.array([0, 1]), np.array([0, 1, 1, 2, 2]), np.array([50, 0, 2000, 300])
    )
    weights = np.array([3.0, 0.5, -0.3, -2.0])

    def objective(w):
        p, u = (
            sigmoid(examples.margins(w)).mean() for examples in (positive, unlabelled)
        )
        assert (u < prior * p) == clipped
        return (
            prior * p - u if clipped else prior * (1 - p) + u - prior * p
        ) + L1_PENALTY * prior / 2 * w[:2].sum()

    numeric_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert risk_gradient(weights, positive, unlabelled, prior) == pytest.approx(
        numeric_gradient, abs=1e-7
    )


def test_flags_insults_at_end_of_long_text_but_not_edge_case_texts(spark, model):
    long_text = generate_text(random.Random(1), 20_000)
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, long_text, (None, f"{long_text} GROBNIK, vexwit!")]
    )
    scored_rows = score_toxicity(docs.union(docs), model).collect()
    assert len(scored_rows) == 2 * docs.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id is None)
        for row in scored_rows
    )


def test_handles_no_positive_labels_and_empty_corpus(spark, corpus):
    negative_labels = spark.createDataFrame([(1, 0)], LABEL_SCHEMA)
    empty_labels = spark.createDataFrame([], LABEL_SCHEMA)
    for labels in (negative_labels, empty_labels):
        assert (
            score_toxicity(corpus, fit_toxicity(corpus, labels))
            .where("score > 0.001")
            .isEmpty()
        )
    empty_df = corpus.limit(0)
    assert (
        score_toxicity(
            empty_df,
            fit_toxicity(empty_df, spark.createDataFrame([(1, 1)], LABEL_SCHEMA)),
        ).collect()
        == []
    )
