"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

No negative labels are required. The corpus is a mixture of toxic and clean text in a known
proportion, the class prior, so the loss on clean text is the corpus loss minus the toxic contribution.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.kernels.arrays import columns
from trailmesh.llm import spans
from trailmesh.llm.batches import with_computed_columns, iter_chunks, pack, unpack
from trailmesh.llm.columns import null_to_empty
from trailmesh.llm.fitting import adam, sample_labelled_texts, sigmoid

# Word prefixes of these byte lengths are features alongside whole words, so inflected forms share weights.
STEM_BYTES = (4, 5, 6, 7, 8)
# Number of leading key bits that index the Bloom filter, which drops most non-candidate keys before counting.
BLOOM_FILTER_BITS = 26
# Feature selection thresholds: the fraction of the gap between the prior and 1 that a feature's estimated
# precision must close, and the minimum log-likelihood ratio against chance.
MIN_GAIN, MIN_EVIDENCE = 0.4, 4.0
# L1 regularization strength, in misclassified positive examples per unit of weight.
L1_PENALTY = 0.02
TRAINING_STEPS = 300


class Examples(NamedTuple):
    """Sparse features in CSR layout: feature indices (`cues`), row offsets (`bounds`) and word counts per text."""

    cues: np.ndarray
    bounds: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pd.Index) -> Examples:
        text_ids, keys, n_words = _extract_feature_keys(texts)
        feature_ids = vocabulary.get_indexer(keys)
        pairs = np.sort(
            text_ids[feature_ids >= 0] << 32 | feature_ids[feature_ids >= 0]
        )
        pairs = pairs[spans.run_starts(pairs)]
        return cls(
            pairs.astype(np.int32),
            np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
            n_words,
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute logits. `weights` holds the feature weights, a length weight to offset chance matches, and a bias."""
        feature_sums = np.bincount(
            spans.group_ids_from_offsets(self.bounds),
            weights[self.cues],
            len(self.n_words),
        )
        return feature_sums + weights[-2] * self._length() + weights[-1]

    def gradient(self, margin_grads: np.ndarray, n_weights: int) -> np.ndarray:
        """Compute the gradient of the mean loss from the loss derivatives with respect to the margins."""
        feature_grads = np.bincount(
            self.cues, np.repeat(margin_grads, np.diff(self.bounds)), n_weights - 2
        )
        return np.append(
            feature_grads, [margin_grads @ self._length(), margin_grads.sum()]
        ) / max(len(margin_grads), 1)

    def _length(self) -> np.ndarray:
        return np.log1p(self.n_words / 1000)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over binary features keyed by `cues`; see `Examples.margins` for the `weights` layout."""

    cues: pd.Index
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> dict:
        score = sigmoid(Examples.of(texts, self.cues).margins(self.weights))
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = 20_000,
    max_unlabelled: int = 50_000,
    label: str = "toxic",
    id_column: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a PU classifier, using documents whose `label` is 1 as positives and the corpus as unlabelled data.

    Other labels are only used to estimate `prior` when it is not given. The features are the words and stems
    that occur in at least two positive examples and are far more frequent there than in the corpus. Their
    weights minimize the non-negative risk on at most `max_positives` and `max_unlabelled` documents,
    sampled by hash. Null ids and labels are skipped. If no features are selected, e.g. without positive
    examples, every text scores the prior, which is 0 if there are no labels.
    """
    is_toxic = F.col(label).cast("int") > 0
    if prior is None:
        prior = labels.agg(F.avg(is_toxic.cast("double"))).first()[0] or 0.0
    elif not 0 < prior < 1:
        raise ValueError(f"the prior must lie between 0 and 1, got {prior}")
    prior = min(max(prior, 1e-9), 1 - 1e-9)
    corpus = docs.select(
        F.xxhash64(id_column, null_to_empty(text)).alias("id"),
        null_to_empty(text).alias("text"),
    )
    with workspace.scope(docs.sparkSession):
        positives = sample_labelled_texts(
            docs, labels.where(is_toxic), is_toxic, max_positives, id_column, text
        )
        positives = workspace.stage(positives)
        vocabulary, n_docs = _select_features(positives, corpus, prior)
        weights = np.append(np.zeros(len(vocabulary) + 1), np.log(prior / (1 - prior)))
        if len(vocabulary):
            sample = corpus.where(
                F.pmod("id", F.lit(1 << 50))
                < (1 << 50) * min(1.0, max_unlabelled / n_docs)
            )
            examples = _collect_examples(
                positives, vocabulary, max_positives
            ), _collect_examples(sample, vocabulary, max_unlabelled)
            weights = adam(
                lambda params: risk_gradient(params, *examples, prior),
                weights,
                TRAINING_STEPS,
                rate=0.2,
            )
    return ToxicityModel(vocabulary, weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted``: 1 if the score is at least 0.5, else 0.

    Null or empty texts are scored as having no features. All rows are preserved, including duplicates.
    Existing columns with the output names are overwritten. No shuffle is required.
    """
    return with_computed_columns(
        docs, null_to_empty(text), "score double, predicted int", model.predict
    )


def risk_gradient(
    weights: np.ndarray, positive: Examples, unlabelled: Examples, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk under the sigmoid loss.

    The risk is ``prior * (1 - P) + max(0, U - prior * P)``, where P and U are the mean scores of the two
    samples. The second term estimates the false positive risk. A negative estimate means the model is
    overfitting the positive examples, so the step is taken to increase that estimate instead.
    """
    positive_scores = sigmoid(positive.margins(weights))
    unlabelled_scores = sigmoid(unlabelled.margins(weights))
    false_neg_grad = -prior * positive.gradient(
        positive_scores * (1 - positive_scores), len(weights)
    )
    false_pos_grad = (
        unlabelled.gradient(unlabelled_scores * (1 - unlabelled_scores), len(weights))
        + false_neg_grad
    )
    is_overfitting = unlabelled_scores.sum() < prior * positive_scores.mean() * len(
        unlabelled_scores
    )
    gradient = -false_pos_grad if is_overfitting else false_neg_grad + false_pos_grad
    gradient[:-2] += L1_PENALTY * prior / len(positive_scores) * np.sign(weights[:-2])
    return gradient


def _select_features(
    positives: DataFrame, corpus: DataFrame, prior: float
) -> tuple[pd.Index, int]:
    """Select features by document frequency in `positives` versus `corpus`; return their keys and the corpus size."""
    candidates = workspace.stage(
        _document_frequencies(positives).where("count > 1").toDF("key", "seen")
    )
    n_docs = corpus.count()
    if candidates.isEmpty():
        return pd.Index([], np.int64), n_docs

    frequencies = _document_frequencies(corpus, _build_bloom_filter(candidates)).join(
        candidates, "key"
    )
    observed = F.col("seen")
    expected = F.col("count") * (positives.count() / n_docs)
    log_likelihood_ratio = observed * F.log(observed / expected) - (observed - expected)
    is_predictive = (prior * observed / expected >= prior + MIN_GAIN * (1 - prior)) & (
        log_likelihood_ratio >= MIN_EVIDENCE
    )
    return (
        pd.Index(
            np.sort(
                frequencies.where(is_predictive)
                .select("key")
                .toArrow()["key"]
                .to_numpy()
            )
        ),
        n_docs,
    )


def _build_bloom_filter(keys: DataFrame) -> np.ndarray:
    """Build a fixed-size, single-hash Bloom filter over `keys`."""
    slots = keys.select(
        F.shiftrightunsigned("key", 64 - BLOOM_FILTER_BITS).alias("slot")
    )
    words = slots.groupBy(F.expr("slot DIV 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
    )
    word_indices, bits = columns(words.toArrow(), "word", "bits")
    bloom_filter = np.zeros((1 << BLOOM_FILTER_BITS) // 64, np.int64)
    bloom_filter[word_indices] = bits
    return bloom_filter.view(np.uint64)


def _document_frequencies(
    texts: DataFrame, bloom_filter: np.ndarray | None = None
) -> DataFrame:
    """Return the ``count`` of texts containing each ``key``, optionally prefiltering keys with `bloom_filter`."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            text_ids, keys, _ = _extract_feature_keys(chunk["text"])
            if bloom_filter is not None:
                slots = keys.view(np.uint64) >> (64 - BLOOM_FILTER_BITS)
                is_candidate = (bloom_filter[slots >> 6] >> (slots & 63)) & 1 == 1
                text_ids = text_ids[is_candidate]
                keys = keys[is_candidate]
            is_duplicate = (
                pd.Series(
                    spans.hash_with_keys(spans.mix64(keys.view(np.uint64)), text_ids)
                )
                .duplicated()
                .to_numpy()
            )
            yield pa.record_batch(
                list(np.unique(keys[~is_duplicate], return_counts=True)),
                ["key", "count"],
            )

    counts = texts.select("text").mapInArrow(count_keys, "key long, count long")
    return counts.groupBy("key").agg(F.sum("count").alias("count"))


def _collect_examples(texts: DataFrame, vocabulary: pd.Index, limit: int) -> Examples:
    """Collect the features of at most `limit` texts to the driver. The raw text stays on the executors."""

    def featurize(chunk: pa.Array) -> dict:
        examples = Examples.of(chunk, vocabulary)
        return {
            "cues": pack(examples.cues, examples.bounds),
            "n_words": examples.n_words,
        }

    features = with_computed_columns(
        texts, F.col("text"), "cues binary, n_words long", featurize
    ).select("id", "cues", "n_words")
    collected = features.orderBy("id").limit(limit).toArrow()
    return Examples(
        *unpack(collected["cues"], np.int32), collected["n_words"].to_numpy()
    )


def _extract_feature_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash key of every word and stem, and the word count of each text."""
    words = spans.letter_runs(pc.utf8_lower(texts))
    text_ids = words.owners()
    prefixes = words.heads()
    lengths = words.stops - words.starts
    features = [(text_ids, words.hashes())]
    for n_bytes in STEM_BYTES:
        long_enough = lengths >= n_bytes
        text_ids = text_ids[long_enough]
        prefixes = prefixes[long_enough]
        lengths = lengths[long_enough]
        features.append(
            (text_ids, (prefixes & spans.LOW_BYTE_MASKS[n_bytes]) * spans.GOLDEN_GAMMA)
        )
    text_ids, keys = map(np.concatenate, zip(*features))
    return text_ids, keys.view(np.int64), words.counts()
