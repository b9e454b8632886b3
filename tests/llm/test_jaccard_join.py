import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    documents,
    lower_ascii,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_sorted
from trailmesh.llm import jaccard_join as joining
from trailmesh.llm import queries, shingles, signature_trees, spans
from trailmesh.llm.jaccard_join import drop_near_duplicates, jaccard_join


def brute_force_jaccard_join(texts, threshold, width):
    words = [split_words(lower_ascii(text)) for text in texts]
    shingle_sets = [
        (
            {tuple(w[pos : pos + width]) for pos in range(max(len(w) - width + 1, 1))}
            if w
            else set()
        )
        for w in words
    ]
    component_ids, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            min_id, max_id = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (i, len(shingle_set), component_ids[i], degrees[i])
        for i, shingle_set in enumerate(shingle_sets)
    ]


def generate_near_duplicates(rng):
    """Generate edit chains, one large cluster, exact duplicates and unrelated texts that share a passage."""
    texts, shared_passage = [], generate_text(rng, 60)
    for n_variants in [90, *(rng.randint(1, 9) for _ in range(25))]:
        cluster = [
            generate_text(
                rng, 70 if n_variants == 90 else rng.choice([3, 8, 40, 200])
            ).split()
        ]
        for _ in range(n_variants):
            words = list(rng.choice(cluster))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = generate_text(
                rng, rng.randint(1, 2)
            ).split()
            cluster.append(words)
        texts += [" ".join(words) for words in cluster]
    texts += [
        f"{generate_text(rng, rng.randint(1, 40))} {shared_passage}" for _ in range(50)
    ]
    texts += [
        *rng.choices(texts, k=30),
        *(text.upper() for text in texts[::20]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold, width, tree_shingles",
    [(0.75, 5, 750_000), (0.75, 5, 3_000), (0.4, 2, 5_000)],
)
def test_link_counts_and_components_match_brute_force(
    spark, monkeypatch, threshold, width, tree_shingles
):
    monkeypatch.setattr(shingles, "SHARD_BYTES", tree_shingles)
    monkeypatch.setattr(shingles, "BUCKET_BYTES", 8 * tree_shingles)
    texts = generate_near_duplicates(random.Random(tree_shingles))
    result_df = jaccard_join(documents(spark, texts), threshold, width, tree_shingles)
    assert collect_sorted(result_df) == brute_force_jaccard_join(
        texts, threshold, width
    )


def test_dense_clusters_and_outliers_match_brute_force(spark, cramped, monkeypatch):
    input_counts = []
    original_crowd_links = joining.crowd_links
    monkeypatch.setattr(
        joining,
        "crowd_links",
        lambda *args: input_counts.append(args[0].count())
        or original_crowd_links(*args),
    )
    rng, texts = random.Random(3), []
    base_words = generate_text(rng, 120).split()
    # The first two clusters are similar enough to produce some cross-cluster matches.
    for template in (
        base_words,
        base_words[:108] + generate_text(rng, 12).split(),
        generate_text(rng, 80).split(),
    ):
        for i in range(100):
            words = list(template)
            for pos in rng.sample(range(len(words)), rng.choice([1, 1, 1, 2, 3, 5])):
                words[pos] = f"edit{i % 40}"
            texts.append(" ".join(words))
    texts += rng.choices(texts, k=40)
    assert collect_sorted(
        jaccard_join(documents(spark, texts), tree_shingles=2_000)
    ) == brute_force_jaccard_join(texts, 0.75, 5)
    assert 0 < input_counts[0] < 300


def test_skewed_near_duplicates_avoid_pairwise_comparison(spark, monkeypatch):
    row_counts = []
    original_tree_pairs = joining._tree_pairs

    def spy_tree_pairs(*args):
        sets_df = original_tree_pairs(*args)
        row_counts.append(sets_df.count())
        return sets_df

    monkeypatch.setattr(joining, "_tree_pairs", spy_tree_pairs)
    template = " ".join(f"w{i}" for i in range(60))
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", f"concat(if(id % 3 = 0, '{template} ', ''), id) AS text"
    )
    counts_df = (
        jaccard_join(docs, tree_shingles=50_000)
        .where("n_links > 0")
        .groupBy("component_id", "n_links")
        .count()
    )
    assert collect_sorted(counts_df) == [(0, 19_999, 20_000)]
    # Collisions between short shingle keys produce a few candidate sets. A pairwise join would shuffle millions.
    assert len(row_counts) == 1 and row_counts[0] < 20


def test_query_matches_reference_sql(spark, data_dir):
    docs = queries.read(spark, data_dir, "documents")
    components_df = queries.near_copy_components(spark, data_dir)
    assert_agrees_with_sql(
        components_df, queries.NEAR_COPY_COMPONENTS_SQL, documents=docs
    )


def test_handles_ties_duplicates_null_ids_and_column_name_collisions(spark, cramped):
    # Sharing three of four shingles puts the similarity exactly at the threshold.
    rows = [
        (9, "a b c d e f g"),
        (4, "a b c d e f g h"),
        (4, "a b c d e f g h"),
        (None, "A b c d e f g"),
        (None, "z"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (4, "other"), (7, ""), (8, None)]),
        "digest",
        "size",
        "key",
    )
    assert collect_sorted(jaccard_join(docs)) == [
        *[
            (None, 1, None, 0),
            (None, 3, 4, 3),
            (4, 1, 4, 0),
            (4, 4, 4, 3),
            (4, 4, 4, 3),
        ],
        *[(7, 0, 7, 0), (8, 0, 8, 0), (9, 3, 4, 3)],
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(None, "z"), (4, "a b c d e f g h"), (4, "other"), (7, ""), (8, None)]
    assert collect_sorted(deduped_df.select("doc_id", "text")) == expected


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert collect_sorted(
        jaccard_join(documents(spark, texts))
    ) == brute_force_jaccard_join(texts, 0.75, 5)


def test_shared_passage_creates_no_candidate_blocks(spark):
    rng = random.Random(0)
    shared_passage = generate_text(rng, 100)
    docs = documents(
        spark, [f"{shared_passage} {generate_text(rng, 50)}" for _ in range(300)]
    )
    shards = shingles.shard_texts(
        docs.selectExpr("doc_id", "unhex(md5(text)) AS digest", "text"), 5
    )
    assert shingles.block_memberships(shards, Fraction(3, 4)).isEmpty()


def test_traversal_prunes_unrelated_subtrees(monkeypatch):
    comparison_counts = []
    original_filter = signature_trees._promising
    monkeypatch.setattr(
        signature_trees,
        "_promising",
        lambda *args: comparison_counts.append(len(args[1])) or original_filter(*args),
    )
    tokens = spans.mix64(np.tile(np.arange(256 * 20, dtype=np.uint64), 2))
    zeros = np.zeros(512, np.int64)
    token_sets = (tokens, np.arange(513) * 20)
    empty_markers = (tokens[:0], np.zeros(513, np.int64))
    pair_batches = signature_trees.find_similar_pairs(
        zeros, zeros, token_sets, empty_markers, Fraction(3, 4)
    )
    assert sorted(sorted(pair) for a, b in pair_batches for pair in zip(a, b)) == [
        [n, n + 256] for n in range(256)
    ]
    assert sum(comparison_counts) < 512 * 511 / 2 / 20
