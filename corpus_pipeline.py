"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the schema of `docs`, including extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.llm.columns import word_count
from trailmesh.llm.exact_dedup import DigestIndex
from trailmesh.llm.jaccard_join import drop_near_duplicates
from trailmesh.llm.language_id import fit_language_profiles, filter_by_language_score
from trailmesh.llm.mixing import mix_sources
from trailmesh.llm.pieces import encode_pieces
from trailmesh.llm.queries import load_piece_vocabulary, read


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no language score above 0.5, such as those whose text is null or has no letters.

    Language profiles are fitted on the rows that have a ``lang`` label; the filter also applies to unlabelled rows.
    """
    return filter_by_language_score(docs, fit_language_profiles(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id. Null text counts as empty."""
    return DigestIndex(spark, workspace.new_scratch_path(spark, "digests")).deduplicate(
        docs
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of near-duplicates.

    Documents match at a Jaccard similarity of at least 0.75 over five-word shingles. Those without words are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row each time a document is sampled.

    Documents without words are dropped. A null source is treated as a separate source.
    """
    nested_df = docs.select("doc_id", "source", F.struct("*").alias("doc"))
    return mix_sources(nested_df, tokens=word_count("doc.text")).select("doc.*")


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a round-trip decoding flag. Null text has no tokens."""
    return encode_pieces(docs, load_piece_vocabulary()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the STAGES to the ``documents`` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared folder, so losing an executor only reruns its
    own tasks. Scratch files are deleted after each stage, and intermediate outputs at the end of the run.
    """
    docs = read(spark, sf_dir, "documents")
    with workspace.scope(spark) as materialize_result:
        for _, stage in STAGES[:-1]:
            with workspace.scope(spark) as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize_result(STAGES[-1][1](spark, docs, sf_dir))
