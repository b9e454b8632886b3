"""Queries that run the text operators with production parameters over a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``pages`` (page_id, url, html). Where result columns can be expressed in plain SQL, a ``*_SQL`` constant next to
the query provides a DuckDB reference implementation, and the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.llm.columns import in_fold, word_count
from trailmesh.llm.exact_dedup import DigestIndex
from trailmesh.llm.html_extraction import extract_main_text
from trailmesh.llm.jaccard_join import jaccard_join
from trailmesh.llm.language_id import fit_language_profiles, identify_language
from trailmesh.llm.line_quality import fit_line_labeller, assess_quality
from trailmesh.llm.lm_scoring import score_with_hmm
from trailmesh.llm.mixing import mix_sources
from trailmesh.llm.pieces import PieceVocabulary, encode_pieces
from trailmesh.llm.toxicity import fit_toxicity, score_toxicity
from trailmesh.llm.url_filter import filter_urls, create_rule_table
from trailmesh.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_piece_vocabulary(tokenizer_dir: str | None = None) -> PieceVocabulary:
    """Load the production vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return PieceVocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of a fifth of the documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and degree, at Jaccard >= 0.75 over five-word shingles."""
    return jaccard_join(read(spark, data_dir, "documents"))


NEAR_COPY_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY a, b),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sample in a source-rebalanced mixture, using word counts as token counts."""
    doc_sizes = read(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("n_tokens")
    )
    return mix_sources(workspace.stage(doc_sizes), tokens=F.col("n_tokens"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, content lines and verdict, using a line labeller fit on the quality labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return assess_quality(
        docs, fit_line_labeller(docs, read(spark, data_dir, "labels"))
    ).drop("text")


QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w,
        [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 3)) AS start, unnest([w[i:i + 4] FOR i IN range(1, len(w) - 3)]) AS five
    FROM texts),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(t, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and verdict under URL_RULES. Pages that match no rule are allowed."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, create_rule_table(spark, URL_RULES)).drop("url")


URL_VERDICTS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model, holding a seventh out of training."""
    return score_with_hmm(read(spark, data_dir, "documents"), held_out=in_fold(2, 7))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus into a new digest index in two batches and return each document's deduplication result."""
    index = DigestIndex(spark, workspace.new_scratch_path(spark, "digests"))
    return index.add(read(spark, data_dir, "documents"), waves=2)


EXACT_COPIES_SQL = """
WITH digests AS (
    SELECT doc_id,
        sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, text_sha256
FROM digests WINDOW copies AS (PARTITION BY text_sha256)
"""


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether the ids decode to the original text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, load_piece_vocabulary()).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, holding a quarter of the documents out of training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    profiles = fit_language_profiles(docs.where(~held_out))
    return identify_language(docs, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its character count."""
    return extract_main_text(read(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )
