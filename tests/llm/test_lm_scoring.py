import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    lower_ascii,
    generate_text,
    with_clashing_columns,
    split_words,
)
from trailmesh.llm import queries, spans
from trailmesh.llm.hmm import HiddenMarkovModel
from trailmesh.llm.lm_scoring import MIN_SYMBOL_COUNT, expected_counts, score_with_hmm

SEQUENCES = [[0, 1, 3, 2, 1], [2], [3, 3, 0], [1, 0, 2, 2]]


@pytest.fixture
def chain():
    rng = np.random.default_rng(0)
    return HiddenMarkovModel(
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3).T,
    )


def enumerate_paths(hmm, sequence):
    """Compute a sequence's likelihood and expected counts by enumerating all hidden state paths."""
    counts, likelihood = np.zeros((8, 3)), 0.0
    for path in map(list, product(range(3), repeat=len(sequence))):
        path_prob = hmm.start[path[0]] * hmm.transitions[path[:-1], path[1:]].prod()
        path_prob *= hmm.emissions[sequence, path].prod()
        likelihood += path_prob
        rows = [
            0,
            *(1 + state for state in path[:-1]),
            *(4 + symbol for symbol in sequence),
        ]
        np.add.at(counts, (rows, path * 2), path_prob)
    return likelihood, counts / likelihood


def test_forward_algorithm_matches_path_enumeration(chain):
    actual = chain.log10_likelihoods(
        np.concatenate(SEQUENCES), spans.offsets_from_counts(list(map(len, SEQUENCES)))
    )
    assert 10**actual == pytest.approx(
        [enumerate_paths(chain, sequence)[0] for sequence in SEQUENCES], rel=1e-12
    )


def test_expected_counts_across_partitions_match_path_enumeration(spark, chain):
    encoded_df = spark.createDataFrame(
        [(np.array(s, np.uint16).tobytes(),) for s in SEQUENCES], "symbols binary"
    )
    for window in (9, 2):
        chunks = [
            sequence[i : i + window]
            for sequence in SEQUENCES
            for i in range(0, len(sequence), window)
        ]
        expected = sum(enumerate_paths(chain, chunk)[1] for chunk in chunks)
        assert expected_counts(encoded_df, chain, window) == pytest.approx(
            expected, rel=1e-4
        )


def test_counts_and_base_scores_match_brute_force_regardless_of_token_limit(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, 60, lang) for lang in SYLLABLES for _ in range(10)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "again"), (1, "again")]
    docs = with_clashing_columns(
        documents(spark, rows), "score", "row", "held_out", "id"
    )
    tokenized = [
        (doc_id, split_words(lower_ascii(text)) + [None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if doc_id is None or doc_id % 3
        for token in tokens
    )
    total = counts.total() + len(counts) + 1
    expected = sorted(
        (
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
            sum(math.log10((counts[t] + 1) / total) for t in tokens),
        )
        for _, tokens in tokenized
    )
    results = []
    for token_limit in (20, 100_000):
        scored_df = score_with_hmm(
            docs,
            F.col("doc_id") % 3 == 0,
            iterations=2,
            own_symbols=20,
            held_tokens=token_limit,
        )
        metrics_df = scored_df.select(
            "n_tokens", "n_known", "train_tokens", "base_score", "score"
        )
        results.append(np.array(sorted(metrics_df.collect())))
    assert results[0][:, :4] == pytest.approx(np.array(expected), rel=1e-9)
    assert (
        results[0] == pytest.approx(results[1], rel=1e-5)
        and (results[0][:, 4] < 0).all()
    )


def test_frequent_words_get_distinct_emissions_with_in_memory_lookup_or_join(spark):
    # Both topics use synthetic words with the same counts and suffix, so only per-word emissions distinguish them.
    topic_a, topic_b = ([f"{topic}{i}ling" for i in range(34_000)] for topic in "ab")
    texts = [
        " ".join(topic_a[:200]),
        " ".join(word for pair in zip(topic_a[:100], topic_b) for word in pair),
    ]
    texts += [
        " ".join(words[i : i + 200])
        for words in (topic_a, topic_b)
        for i in range(0, 34_000, 200)
    ] * MIN_SYMBOL_COUNT
    docs, scores = documents(spark, texts), []
    for limits in ({}, {"held_tokens": 20_000}):
        scored_df = score_with_hmm(docs, F.col("doc_id") < 2, iterations=3, **limits)
        scores.append(dict(scored_df.select("doc_id", "score").collect()))
        assert scores[-1][0] > scores[-1][1] + 10
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_single_state_hmm_matches_unigram_model(spark):
    docs = documents(spark, ["a a b", "a c"] * 50)
    scores = (
        score_with_hmm(docs, n_states=1, iterations=1)
        .select("doc_id", "score")
        .where("doc_id < 2")
        .collect()
    )
    expected = {0: math.log10(3 * 3 * 1 * 2 / 7**4), 1: math.log10(3 * 1 * 2 / 7**3)}
    assert dict(scores) == pytest.approx(expected, abs=0.01)


def test_hmm_outperforms_unigram_baseline_on_held_out_text(spark, large_dir):
    scored_df = queries.language_model_scores(spark, large_dir).where("held_out")
    score, base_score, n_tokens = scored_df.selectExpr(
        "sum(score)", "sum(base_score)", "sum(n_tokens)"
    ).first()
    assert (score - base_score) / n_tokens > 0.1


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = score_with_hmm(
        documents(spark, ["a b"]), F.lit(True), iterations=1
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0,
    ) and math.isfinite(row.score)
    assert score_with_hmm(documents(spark, []), iterations=1).collect() == []
