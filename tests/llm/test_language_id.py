import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted
from trailmesh.llm import queries
from trailmesh.llm.language_id import (
    FrequencyTable,
    fit_language_profiles,
    identify_language,
    filter_by_language_score,
)


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, 80, lang), lang)
        for lang in SYLLABLES
        for doc_id in range(10)
    ]
    rows += [
        (None, None, "ka"),
        (1, "unlabelled", None),
        (2, "schungschungschung", "ka"),
    ]
    return fit_language_profiles(
        with_clashing_columns(documents(spark, rows), "word", "count", "key")
    )


def test_held_out_accuracy(spark, data_dir):
    predictions_df = queries.predicted_languages(spark, data_dir).join(
        queries.read(spark, data_dir, "documents"), "doc_id"
    )
    n_docs, accuracy = (
        predictions_df.where("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert n_docs > 200 and accuracy > 0.98


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(profiles):
    words = [
        "schungschungschung",
        "schungschungschungschung",
        "ПОПОПОПОПО",
        "qqöqq",
        "kakikutamona",
    ]
    assert profiles.predict(pa.array(words))["lang_pred"].to_pylist() == [
        "ka",
        "öl",
        "ру",
        "öl",
        "ka",
    ]


def test_rare_words_and_ngrams_are_scored_regardless_of_min_share(spark):
    rng = random.Random(0)
    rows = [(0, generate_text(rng, 800, lang), lang) for lang in SYLLABLES] + [
        (1, "schungschungschung öl", "ka")
    ]
    train_df = documents(spark, rows)
    texts = ["schungschungschung", "öl", "öl", "qqöqq", *EDGE_CASE_TEXTS]
    texts += [generate_text(rng, 3, lang) for lang in [*SYLLABLES] * 9]
    expected = fit_language_profiles(train_df).predict(
        pa.array([text or "" for text in texts])
    )
    docs = with_clashing_columns(documents(spark, texts), "score", "digest", "row")
    actual = (
        identify_language(docs, fit_language_profiles(train_df, min_share=0.01))
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual.column_names == [name for name in docs.columns if name != "score"] + [
        "lang_pred",
        "score",
    ]
    assert actual["lang_pred"].to_pylist() == [
        "ka",
        *expected["lang_pred"].to_pylist()[1:],
    ]
    assert actual["score"].to_numpy() == pytest.approx(expected["score"], rel=1e-9)


def test_frequency_table_counts_duplicate_entries_once():
    table = FrequencyTable(
        np.array([7, 7, 7]), np.array([0, 1, 0]), np.array([2, 3, 2])
    )
    scores = np.zeros((1, 2))
    assert table.add_gains(scores, np.array([0]), np.array([7])).tolist() == [1]
    assert scores.tolist() == [[2, 3]]


def test_prediction_uses_full_text(profiles):
    rng = random.Random(1)
    text = generate_text(rng, 20_000, "ka") + " " + generate_text(rng, 40_000, "öl")
    assert profiles.predict(pa.array([text]))["lang_pred"].to_pylist() == ["öl"]


def test_handles_edge_case_texts_duplicates_and_column_name_collisions(spark, profiles):
    texts = [*EDGE_CASE_TEXTS, "«…» ½ \u0301 😀"]
    docs = with_clashing_columns(documents(spark, texts), "score", "lang_pred")
    predictions = identify_language(docs.union(docs), profiles).collect()
    assert len(predictions) == 2 * len(texts)
    for row in predictions:
        assert row.lang_pred in (
            SYLLABLES if any(map(str.isalpha, row.text or "")) else ["und"]
        )
        assert 0 <= row.score <= 1


def test_filter_drops_texts_with_unidentified_language(spark, profiles):
    docs = with_clashing_columns(
        documents(spark, ["kaki tamo", None, "1 2 3", "漢字"]), "score"
    )
    assert collect_sorted(filter_by_language_score(docs, profiles)) == [
        (0, "kaki tamo", None, None, "0", "0")
    ]


def test_handles_empty_training_set(spark):
    empty_profiles = fit_language_profiles(documents(spark, []))
    docs = documents(spark, ["word", "42"])
    assert (
        collect_sorted(
            identify_language(docs, empty_profiles).select("lang_pred", "score")
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted(
        filter_by_language_score(docs, empty_profiles).select("text")
    ) == [("word",)]
    assert identify_language(docs.limit(0), empty_profiles).collect() == []
