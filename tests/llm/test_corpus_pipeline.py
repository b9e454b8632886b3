import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from trailmesh import workspace


def test_stages_return_expected_rows_and_preserve_schema(spark):
    rng = random.Random(0)
    languages = rng.choices(["ka", "öl"], k=120)
    rows = [
        (n, generate_text(rng, 100, lang), lang, "web" if n < 100 else "books")
        for n, lang in enumerate(languages)
    ]
    rows += [
        (200, None, "ka", None),
        (201, "1 2 3", None, "web"),
        (202, rows[0][1].replace("k", "K"), None, "web"),
    ]
    rows += [
        (203, rows[1][1] + " more", None, "web"),
        rows[2],
        (None, generate_text(rng, 100), None, "web"),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "score", "key", "digest", "weight", "doc", "epoch"
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, "")
        assert result_df.dtypes == docs.dtypes
        docs = workspace.stage(result_df)
        ids_by_stage[name] = sorted(
            -1 if row.doc_id is None else row.doc_id for row in docs.collect()
        )
    assert ids_by_stage["language_id"] == [-1, 0, 1, 2, *range(2, 120), 202, 203]
    assert ids_by_stage["exact_dedup"] == [-1, *range(1, 120), 202, 203]
    assert ids_by_stage["jaccard_join"] == [-1, *range(1, 120), 202]
    assert docs.where("source = 'books'").count() / docs.count() == pytest.approx(
        0.44, abs=0.02
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert encoded_df.where("round_trip AND n_tokens > 100").count() == docs.count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_texts_and_empty_input(spark, name, stage):
    assert (
        stage(
            spark,
            documents(
                spark, [(n // 2, text, "ka") for n, text in enumerate(EDGE_CASE_TEXTS)]
            ),
            "",
        ).count()
        > 0
    )
    assert stage(spark, documents(spark, []), "").count() == 0


def test_run_cleans_up_intermediate_outputs(spark, data_dir):
    shared_dir = Path(urlparse(workspace.get_shared_folder(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.where("round_trip").count() == result_df.count() > 500
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1
