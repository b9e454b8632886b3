"""Word-based language identification with character n-gram backoff (based on Jauhiainen et al., 2016)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.functions.text import quoted
from trailmesh.kernels.arrays import columns, expand_ranges, flatten
from trailmesh.llm import spans
from trailmesh.llm.batches import (
    with_computed_columns,
    iter_chunks,
    to_list_array,
    pack,
    unpack,
)
from trailmesh.llm.columns import null_to_empty, unique_column_name
from trailmesh.operators import skew

UNDETERMINED = "und"
# Smoothing: a word or n-gram unseen in a language gets the lowest relative frequency observable in any
# language, capped at RARE_SHARE and then divided by UNSEEN_FACTOR.
UNSEEN_FACTOR, RARE_SHARE = 4, 4e-6
SCORING_BYTES = 4 << 20


class FrequencyTable:
    """Per-language gains for hashed words or n-grams, where gain is log10(frequency / unseen frequency)."""

    def __init__(
        self, keys: np.ndarray, languages: np.ndarray, gains: np.ndarray
    ) -> None:
        order = np.lexsort([languages, keys])
        order = order[spans.run_starts(keys[order], languages[order])]
        starts = spans.run_starts(keys[order])
        self.keys = pd.Index(keys[order][starts])
        self.bounds = np.append(starts, len(order))
        self.languages = languages[order].astype(np.int32)
        self.gains = gains[order].astype(np.float32)

    def add_gains(
        self, scores: np.ndarray, word_ids: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Add the gains of matching `keys` to `scores` in place and return the number of matches per word."""
        key_indices = self.keys.get_indexer(keys)
        word_ids = word_ids[key_indices >= 0]
        key_indices = key_indices[key_indices >= 0]
        n_known = np.bincount(word_ids, minlength=len(scores))
        match_indices, entry_indices = expand_ranges(
            self.bounds[key_indices], self.bounds[key_indices + 1]
        )
        word_ids = word_ids[match_indices]
        flat_indices = word_ids * scores.shape[1] + self.languages[entry_indices]
        np.add.at(
            scores.ravel(), flat_indices, self.gains[entry_indices].astype(np.float64)
        )
        return n_known


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles for alphabetically sorted `languages`. ``tables[0]`` stores frequent words, ``tables[n]`` n-grams.

    If these in-memory tables are incomplete, the `words` and `ngrams` DataFrames provide a ``language``
    index and a ``gain`` for every ``word`` and n-gram ``key`` seen in training.
    """

    languages: list[str]
    tables: list[FrequencyTable]
    words: DataFrame | None = None
    ngrams: DataFrame | None = None

    def word_scores(
        self, words: pa.Array, joined_ngrams: FrequencyTable | None = None
    ) -> np.ndarray:
        """Return each word's gains, backing off to the mean gain of its longest known n-grams if it is unknown."""
        scores = np.zeros((len(words), len(self.languages)))
        pending = np.flatnonzero(pc.binary_length(words).to_numpy() > 0)
        for n in (0, *range(len(self.tables) - 1, 0, -1)):
            word_ids, keys = _hash_ngrams(words.take(pending), n)
            tables = (
                [self.tables[n], joined_ngrams]
                if n and joined_ngrams
                else [self.tables[n]]
            )
            n_known = sum(
                table.add_gains(scores, pending[word_ids], keys) for table in tables
            )[pending]
            scores[pending] /= np.maximum(n_known, 1)[:, None]
            pending = pending[n_known == 0]
        return scores

    def predict(self, texts: pa.Array) -> dict:
        if self.words is not None:
            raise ValueError(
                "these profiles are partly Spark tables; use identify_language"
            )
        text_ids, word_ids, words = _tokenize_words(texts)
        n_words = np.bincount(
            text_ids, (pc.binary_length(words).to_numpy() > 0)[word_ids], len(texts)
        )
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        return self.decide(
            _sum_scores_per_text(
                self.word_scores(words), text_ids, word_ids, len(texts)
            ),
            n_words,
        )

    def held_totals(self, texts: pa.Array) -> dict:
        """Return each text's word count, total gains from the in-memory word table, and unmatched words."""
        text_ids, word_ids, words = _tokenize_words(texts)
        scores = np.zeros((len(words), len(self.languages)))
        is_word = pc.binary_length(words).to_numpy() > 0
        is_rare = (
            is_word & (self.tables[0].add_gains(scores, *_hash_ngrams(words, 0)) == 0)
        )[word_ids]
        offsets = np.searchsorted(text_ids[is_rare], np.arange(len(texts) + 1))
        totals = _sum_scores_per_text(scores, text_ids, word_ids, len(texts))
        return {
            "n_words": np.bincount(text_ids[is_word[word_ids]], minlength=len(texts)),
            "totals": pack(
                totals.ravel(), np.arange(len(texts) + 1) * len(self.languages)
            ),
            "rare": to_list_array(
                words.take(word_ids[is_rare]).cast(pa.string()), offsets
            ),
        }

    def missing_ngrams(self, unseen: pa.Array) -> dict:
        """For each list of unseen words, return the candidate backoff n-gram keys that are not in memory."""
        words = unseen.flatten()
        text_ids = spans.group_ids_from_offsets(
            spans.offsets_from_counts(unseen.value_lengths().to_numpy())
        )
        pending = np.arange(len(words))
        missing = [(np.zeros(0, np.int64),) * 2]
        for n in range(len(self.tables) - 1, 0, -1):
            word_ids, keys = _hash_ngrams(words.take(pending), n)
            in_memory = self.tables[n].keys.get_indexer(keys) >= 0
            missing.append((text_ids[pending[word_ids[~in_memory]]], keys[~in_memory]))
            pending = np.delete(pending, word_ids[in_memory])
        text_ids, keys = map(np.concatenate, zip(*missing))
        return {
            "missing": to_list_array(
                keys[np.argsort(text_ids)],
                spans.offsets_from_counts(np.bincount(text_ids, minlength=len(unseen))),
            )
        }

    def decide(self, totals: np.ndarray, n_words: np.ndarray) -> dict:
        # Words are not independent, so the log odds grow only with the square root of the word count.
        odds = 10 ** (
            (totals - totals.max(axis=1, keepdims=True))
            / np.sqrt(np.maximum(n_words, 1))[:, None]
        )
        predicted_ids = np.where(
            n_words > 0, totals.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(predicted_ids),
            "score": (n_words > 0) / odds.sum(axis=1),
        }


def fit_language_profiles(
    docs: DataFrame,
    min_share: float = 4e-6,
    max_ngram_length: int = 5,
    label_column: str = "lang",
    text: str = "text",
) -> LanguageProfiles:
    """Fit language profiles from the word and character n-gram counts of all labelled `docs`.

    No features are pruned. Tasks keep a feature in memory if it makes up at least `min_share` of any language's
    words, or of its n-grams of one length: at most ``(max_ngram_length + 1) / min_share`` keys per language,
    regardless of corpus size. The rest are joined from Spark tables, so `min_share` does not affect results.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "word"):
            for lang, rows in _group_by_language(chunk):
                for n in range(1, max_ngram_length + 1):
                    word_ids, keys = _hash_ngrams(rows["word"], n)
                    codes, keys = pd.factorize(keys)
                    counts = np.bincount(
                        codes, rows["count"].to_numpy()[word_ids]
                    ).astype(np.int64)
                    group_columns = {
                        "lang": pa.repeat(lang, len(keys)),
                        "n": np.full(len(keys), n),
                    }
                    yield pa.record_batch(
                        group_columns | {"key": keys, "count": counts}
                    )

    labelled = (
        docs.select(F.col(label_column).cast("string"), null_to_empty(text))
        .toDF("lang", "text")
        .where("lang IS NOT NULL")
    )
    words = labelled.mapInArrow(_count_words, "lang string, word string, count long")
    words = workspace.stage(
        words.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    ngrams = words.mapInArrow(count_ngrams, "lang string, n long, key long, count long")
    ngrams = workspace.stage(
        ngrams.groupBy("lang", "n", "key").agg(F.sum("count").alias("count"))
    )
    words = words.withColumn("n", F.lit(0))
    stats = (
        words.select("lang", "n", "count")
        .union(ngrams.select("lang", "n", "count"))
        .groupBy("lang", "n")
    )
    stats = stats.agg(
        F.sum("count").alias("total"), F.min("count").alias("least")
    ).collect()
    languages = sorted({row.lang for row in stats})
    if not languages:
        return LanguageProfiles([], [])
    min_freq = {
        n: min([RARE_SHARE, *(1 / row.total for row in stats if row.n == n)])
        for _, n, _, _ in stats
    }
    totals = [
        {
            "lang": lang,
            "n": n,
            "language": languages.index(lang),
            "total": total,
            "unseen": min_freq[n] / UNSEEN_FACTOR,
        }
        for lang, n, total, _ in stats
    ]
    totals = F.broadcast(
        docs.sparkSession.createDataFrame(pa.Table.from_pylist(totals))
    )
    share = F.col("count") / F.col("total")
    gain = F.log10(share / F.col("unseen")).cast("float")
    words, ngrams = (
        counts.join(totals, ["lang", "n"]).withColumn("gain", gain)
        for counts in (words, ngrams)
    )

    def collect_frequent_entries(entries: DataFrame, key_column: str) -> pa.Table:
        """Collect all languages' entries for keys that are frequent in at least one language."""
        frequent_keys = F.broadcast(
            entries.where(share >= min_share).select(key_column)
        )
        return (
            entries.join(frequent_keys, key_column, "semi")
            .select("n", key_column, "language", "gain")
            .toArrow()
        )

    frequent = collect_frequent_entries(words, "word")
    tables = [
        FrequencyTable(
            _hash_ngrams(frequent["word"], 0)[1], *columns(frequent, "language", "gain")
        )
    ]
    frequent = collect_frequent_entries(ngrams, "key")
    for n in range(1, max_ngram_length + 1):
        tables.append(
            FrequencyTable(
                *columns(frequent.filter(pc.field("n") == n), "key", "language", "gain")
            )
        )
    if all(row.least / row.total >= min_share for row in stats):
        return LanguageProfiles(languages, tables)
    words, ngrams = words.select("word", "language", "gain"), ngrams.select(
        "key", "language", "gain"
    )
    return LanguageProfiles(languages, tables, words, ngrams)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a confidence ``score`` from 0 to 1, using each full text.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the profiles are
    empty. Ties, such as for a script missing from every profile, resolve to the first language alphabetically.
    All rows are preserved, including duplicates. Existing columns with the output names are overwritten.
    """
    return _with_predictions(docs, profiles, text, "lang_pred", "score")


def filter_by_language_score(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return rows scoring above `min_score`, unchanged. With empty profiles, return all rows containing a letter."""
    if not profiles.languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    lang = unique_column_name(docs, "lang_pred")
    score = unique_column_name(docs, "score")
    return (
        _with_predictions(docs, profiles, text, lang, score)
        .where(F.col(score) > min_score)
        .drop(lang, score)
    )


def _with_predictions(
    docs: DataFrame, profiles: LanguageProfiles, text: str, lang: str, score: str
) -> DataFrame:
    """Add the `lang` and `score` columns. No shuffle is needed if the profiles are entirely in memory."""
    if profiles.words is None:

        def predict(texts: pa.Array) -> dict:
            return dict(zip((lang, score), profiles.predict(texts).values()))

        return with_computed_columns(
            docs,
            null_to_empty(text),
            f"{lang} string, {score} double",
            predict,
            SCORING_BYTES,
        )
    digest = unique_column_name(docs, "digest")
    passthrough_columns = [
        quoted(name) for name in docs.columns if name.lower() not in (lang, score)
    ]
    keyed = docs.withColumn(digest, F.unhex(F.md5(null_to_empty(text))))
    predictions = _predict_with_joins(
        keyed.select(digest, null_to_empty(text)).toDF("digest", "text"), profiles
    )
    return skew.join(
        keyed.select(digest, *passthrough_columns),
        predictions.toDF(digest, lang, score),
        [digest],
        "left",
    ).drop(digest)


def _predict_with_joins(texts: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict a language and score per ``digest`` by joining rare words, then the rare n-grams of unseen words."""
    local_profiles = LanguageProfiles(profiles.languages, profiles.tables)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "unseen", SCORING_BYTES // 32):
            totals = (
                unpack(batch["totals"], np.float64)[0].reshape(len(batch), -1).copy()
            )
            text_ids, (languages, gains) = flatten(batch["known"])
            np.add.at(totals, (text_ids, languages), gains.astype(np.float64))
            words = batch["unseen"].flatten().dictionary_encode()
            scores = local_profiles.word_scores(
                words.dictionary, FrequencyTable(*flatten(batch["ngrams"])[1])
            )
            text_ids = spans.group_ids_from_offsets(
                spans.offsets_from_counts(batch["unseen"].value_lengths().to_numpy())
            )
            totals += _sum_scores_per_text(
                scores, text_ids, words.indices.to_numpy(), len(batch)
            )
            yield pa.record_batch(
                {"digest": batch["digest"]}
                | local_profiles.decide(totals, batch["n_words"].to_numpy())
            )

    with workspace.scope(texts.sparkSession) as stage_result:
        schema = "n_words long, totals binary, rare array<string>"
        df = with_computed_columns(
            texts, F.col("text"), schema, local_profiles.held_totals, SCORING_BYTES
        ).drop("text")
        df = workspace.stage(df.withColumn("row", F.monotonically_increasing_id()))

        words = skew.join(
            df.select("row", F.explode("rare").alias("word")),
            profiles.words,
            ["word"],
            "left",
        )
        is_known = F.col("gain").isNotNull()
        known, unseen = F.when(is_known, F.struct("language", "gain")), F.when(
            ~is_known, F.col("word")
        )
        words = (
            words.select("row", known.alias("known"), unseen.alias("unseen"))
            .repartition("row")
            .groupBy("row")
        )
        words = workspace.stage(
            words.agg(
                *(F.collect_list(name).alias(name) for name in ("known", "unseen"))
            )
        )

        unseen = words.select("row", "unseen").where(F.size("unseen") > 0)
        missing = with_computed_columns(
            unseen,
            F.col("unseen"),
            "missing array<long>",
            local_profiles.missing_ngrams,
            SCORING_BYTES // 32,
        )
        missing = workspace.stage(
            missing.select("row", F.explode(F.array_distinct("missing")).alias("key"))
        )
        ngrams = skew.join(missing, profiles.ngrams, ["key"]).groupBy("row")
        ngrams = ngrams.agg(
            F.collect_list(F.struct("key", "language", "gain")).alias("ngrams")
        )

        df = (
            df.drop("rare")
            .join(words.hint("merge"), "row", "left")
            .join(ngrams.hint("merge"), "row", "left")
        )
        df = df.withColumns(
            {
                name: F.coalesce(name, F.array())
                for name in ("known", "unseen", "ngrams")
            }
        )
        return stage_result(
            df.mapInArrow(
                predict_batches, "digest binary, lang_pred string, score double"
            ).dropDuplicates(["digest"])
        )


def _sum_scores_per_text(
    scores: np.ndarray, text_ids: np.ndarray, word_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Sum the word `scores` indexed by `word_ids`, grouped by text and language."""
    by_language = np.ascontiguousarray(scores.T)
    return np.column_stack(
        [np.bincount(text_ids, gains[word_ids], n_texts) for gains in by_language]
    ).astype(np.float64)


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each token's text index and word index, and the lowercased vocabulary, which may have empty strings."""
    runs = spans.letter_runs(pc.ascii_lower(texts))
    word_ids, words = runs.distinct()
    is_non_ascii = pc.invert(pc.string_is_ascii(words))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.filter(is_non_ascii)), r"^\PL+|[^\pL\pM]+", ""
    )
    return (
        runs.owners(),
        word_ids,
        pc.replace_with_mask(words, is_non_ascii, normalized),
    )


def _hash_ngrams(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each n-gram of the space-padded `words`. If `n` is 0, hash whole words."""
    data, offsets = spans.to_byte_buffer(words)
    if n == 0:
        return np.arange(len(words)), spans.hash_ranges(
            data, offsets[:-1], offsets[1:]
        ).view(np.int64)
    data = np.insert(data, np.repeat(offsets, 2)[1:-1], ord(" "))
    offsets = offsets + 2 * np.arange(len(offsets))
    char_offsets = np.append(np.flatnonzero(spans.is_utf8_char_start(data)), len(data))
    word_starts = np.searchsorted(char_offsets, offsets)
    word_ids, ngram_starts = expand_ranges(
        word_starts[:-1], np.maximum(word_starts[1:] - n + 1, word_starts[:-1])
    )
    return word_ids, spans.hash_ranges(
        data, char_offsets[ngram_starts], char_offsets[ngram_starts + n]
    ).view(np.int64)


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    return (
        (lang, batch.filter(pc.equal(batch["lang"], lang)))
        for lang in batch["lang"].unique()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, rows in _group_by_language(batch):
            tokenized = (
                _tokenize_words(chunk["text"]) for chunk in iter_chunks([rows], "text")
            )
            counts = pa.concat_tables(
                pa.table({"word": words, "n": np.bincount(word_ids)})
                for _, word_ids, words in tokenized
            )
            counts = (
                counts.filter(pc.field("word") != "")
                .group_by("word", use_threads=False)
                .aggregate([("n", "sum")])
            )
            arrays = (
                pa.repeat(lang, len(counts)),
                counts["word"].cast(pa.string()),
                counts["n_sum"],
            )
            yield from pa.table(arrays, names=["lang", "word", "count"]).to_batches()
