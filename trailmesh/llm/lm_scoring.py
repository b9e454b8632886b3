"""Text scoring with a hidden Markov language model trained on the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.kernels.arrays import columns, expand_ranges, flatten
from trailmesh.llm import spans
from trailmesh.llm.batches import (
    with_computed_columns,
    chunk_ranges,
    iter_chunks,
    to_list_array,
    pack,
    unpack,
)
from trailmesh.llm.columns import null_to_empty
from trailmesh.llm.hmm import HiddenMarkovModel, emission_probability
from trailmesh.operators import skew

# A token's key is a 64-bit hash whose lowest byte is its suffix class.
N_CLASSES = 256
END_TOKEN_KEY = 0
# Tokens below this count are too rare to estimate per-state emission probabilities reliably.
MIN_SYMBOL_COUNT = 10
COUNTING_BYTES = 32 << 20
RECURSION_TOKENS = 1 << 19
# Each training task returns counts for all its symbols, so it must read many more tokens to amortize that cost.
TOKENS_PER_TASK = 1 << 24


@dataclass(frozen=True)
class BroadcastVocabulary:
    """The vocabulary subset broadcast to tasks: the `keys` and `counts` of the most frequent tokens.

    The first `n_own` tokens have dedicated symbols. So do some non-broadcast tokens, whose smoothed counts
    (count + 1) sum to `joined_mass`. All other tokens map to their suffix class's symbol. `masses` holds the
    total smoothed count of each broadcast symbol, including each class's share of the unknown token.
    """

    keys: pd.Index
    counts: np.ndarray
    n_own: int
    masses: np.ndarray
    joined_mass: int

    @classmethod
    def of(
        cls, vocabulary: DataFrame, max_symbols: int, max_tokens: int
    ) -> BroadcastVocabulary:
        # N tokens have fewer than sqrt(2 N) distinct counts. Tied tokens are included or excluded together.
        histogram = vocabulary.groupBy("count").agg(F.count("*").alias("n")).toArrow()
        count_values, n_tokens = columns(
            histogram.sort_by([("count", "descending")]), "count", "n"
        )
        cutoffs = {
            limit: int(count_values[np.cumsum(n_tokens) > limit].max(initial=0))
            for limit in (max_symbols, max_tokens)
        }
        # When symbols are joined, the non-broadcast tokens must be exactly those encoded by their class.
        cutoff = cutoffs[
            max_symbols if cutoffs[max_symbols] >= MIN_SYMBOL_COUNT else max_tokens
        ]
        frequent = vocabulary.where(F.col("count") > cutoff).toArrow()
        keys, counts = columns(
            frequent.sort_by([("count", "descending"), ("key", "ascending")]),
            "key",
            "count",
        )
        infrequent = vocabulary.where(F.col("count") < MIN_SYMBOL_COUNT)
        classes = infrequent.groupBy(F.pmod("key", F.lit(N_CLASSES)).alias("class"))
        class_ids, masses = columns(
            classes.agg(F.sum(F.col("count") + 1).alias("mass")).toArrow(),
            "class",
            "mass",
        )
        token_masses = counts[counts >= MIN_SYMBOL_COUNT] + 1.0
        class_masses = np.bincount(class_ids, masses, N_CLASSES) + 1 / N_CLASSES
        joined_mass = int(
            ((count_values + 1) * n_tokens)[
                (count_values >= MIN_SYMBOL_COUNT) & (count_values <= cutoff)
            ].sum()
        )
        return cls(
            pd.Index(keys),
            counts,
            len(token_masses),
            np.append(token_masses, class_masses),
            joined_mass,
        )

    def encode(self, texts: pa.Array) -> dict:
        """Return each text's symbols, token count, partial log sums and non-broadcast token keys."""
        keys, offsets = _token_keys(texts)
        indices = self.keys.get_indexer(keys)
        text_ids = spans.group_ids_from_offsets(offsets)
        symbols = np.where(
            (indices >= 0) & (indices < self.n_own),
            indices,
            self.n_own + (keys & (N_CLASSES - 1)),
        )
        return {
            "symbols": pack(symbols.astype(_symbol_dtype(len(self.masses))), offsets),
            "n_tokens": np.diff(offsets),
            "log_masses": np.bincount(text_ids, np.log10(self.masses)[symbols]),
            "log_counts": np.bincount(
                text_ids, np.log10(np.append(self.counts, 0) + 1.0)[indices]
            ),
            "rare": to_list_array(
                keys[indices < 0], spans.offsets_from_counts(indices < 0)[offsets]
            ),
        }


def score_with_hmm(
    docs: DataFrame,
    held_out: Column | None = None,
    n_states: int = 8,
    iterations: int = 5,
    own_symbols: int | None = None,
    held_tokens: int = 500_000,
    window: int = 512,
    seed: int = 42,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train an HMM on all `docs` that are not `held_out`, then score the full text of every document.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Each output
    row has its id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under an add-one smoothed unigram model), ``score`` (log10
    probability under the HMM) and the HMM's ``perplexity``.

    States emit symbols: either a token seen at least MIN_SYMBOL_COUNT times or a suffix class. Classes
    emit the remaining tokens in proportion to count + 1, and the unknown token's mass is split across the
    classes, so the model covers the full corpus vocabulary. The vocabulary is a Spark table. At most its
    `held_tokens` most frequent entries are broadcast to tasks, with emissions for at most `own_symbols`
    of them if set. Other counts and emissions are joined, so neither limit affects results. Each of the
    Baum-Welch `iterations` sums expected counts over all training tokens, in sequences of up to `window`
    tokens. Scoring uses a single forward pass per text.

    A null or empty text has only the end token, and a null `held_out` is treated as false. Duplicate rows
    and ids, including null ids, are counted and scored separately. Without training rows, every token is
    unknown. Other columns are ignored, and empty input produces empty output.
    """
    own_symbols = held_tokens if own_symbols is None else own_symbols
    if not (0 <= own_symbols <= held_tokens and min(n_states, window) > 0):
        raise ValueError(
            "need own_symbols within held_tokens, and n_states and window above 0"
        )
    is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select(F.col(id_column), is_held_out, null_to_empty(text)).toDF(
        "id", "held_out", "text"
    )
    with workspace.scope(docs.sparkSession) as stage_result:
        counts = (
            texts.where("NOT held_out")
            .select("text")
            .mapInArrow(_count_tokens, "key long, count long")
        )
        vocabulary = workspace.stage(
            counts.groupBy("key").agg(F.sum("count").alias("count"))
        )
        n_train_tokens, vocab_size = vocabulary.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        broadcast_vocab = BroadcastVocabulary.of(vocabulary, own_symbols, held_tokens)

        schema = "symbols binary, n_tokens long, log_masses double, log_counts double, rare array<long>"
        encoded = with_computed_columns(
            texts, F.col("text"), schema, broadcast_vocab.encode
        ).drop("text")
        encoded = workspace.stage(
            encoded.withColumn("row", F.monotonically_increasing_id())
        )
        rare_sums = stage_result(_rare_token_sums(encoded, vocabulary))
        n_tasks = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            n_train_tokens // TOKENS_PER_TASK,
        )
        model, encoded = _train(
            encoded,
            vocabulary,
            broadcast_vocab,
            n_states,
            iterations,
            window,
            seed,
            n_tasks,
        )
        scored = stage_result(_with_likelihoods(encoded, model))

    n_unknown = F.coalesce("n_unknown", F.lit(0))
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0))
    score = (
        F.col("log_chain")
        + log_counts
        - n_unknown * np.log10(N_CLASSES).item()
        - F.col("log_masses")
    )
    return scored.join(rare_sums, "row", "left").select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - n_unknown).alias("n_known"),
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            - F.col("n_tokens") * np.log10(n_train_tokens + vocab_size + 1).item()
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def expected_counts(
    encoded: DataFrame, model: HiddenMarkovModel, window: int
) -> np.ndarray:
    """Sum `HiddenMarkovModel.expected_counts` over all packed ``symbols``, within and then across tasks."""
    return _collect_model_counts(_sum_expected_counts(encoded, model, window), model)


def _train(
    encoded: DataFrame,
    vocabulary: DataFrame,
    broadcast_vocab: BroadcastVocabulary,
    n_states: int,
    iterations: int,
    window: int,
    seed: int,
    n_tasks: int,
) -> tuple[HiddenMarkovModel, DataFrame]:
    """Run Baum-Welch and return the HMM over the broadcast symbols, and the texts with any ``joined`` emissions."""
    states = _state_names(n_states)
    total_mass = float(broadcast_vocab.masses.sum() + broadcast_vocab.joined_mass)
    texts, joined_counts = encoded.drop("rare"), None

    def initialize_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, counts in (columns(batch, "key", "count") for batch in batches):
            yield pa.record_batch(
                [keys, *_random_counts(keys, counts + 1, n_states, seed).T],
                ["key", *states],
            )

    def estimate_emissions(
        broadcast_counts: np.ndarray, joined_counts: DataFrame | None
    ) -> tuple[np.ndarray, DataFrame]:
        totals, df = broadcast_counts.sum(axis=0), texts
        if joined_counts is not None:
            totals += np.array(joined_counts.agg(*map(F.sum, states)).first())
            frequency = (F.col("count") + 1) / total_mass
            emission_columns = [
                emission_probability(F.col(s), total, frequency).alias(s)
                for s, total in zip(states, totals.tolist())
            ]
            # Correct for `BroadcastVocabulary.encode` using the class's mass instead of the token's.
            class_mass = F.lit(broadcast_vocab.masses[-N_CLASSES:])[
                F.pmod("key", F.lit(N_CLASSES)).cast("int")
            ]
            row_emissions = skew.join(token_positions, joined_counts, ["key"]).groupBy(
                "row"
            )
            row_emissions = row_emissions.agg(
                F.collect_list(F.struct("place", "key", *emission_columns)).alias(
                    "joined"
                ),
                F.sum(F.log10((F.col("count") + 1) / class_mass)).alias("correction"),
            )
            df = texts.join(row_emissions.hint("merge"), "row", "left").withColumn(
                "joined", F.coalesce("joined", F.array())
            )
            df = df.withColumn(
                "log_masses", F.expr("log_masses + coalesce(correction, 0)")
            ).drop("correction")
        return (
            emission_probability(
                broadcast_counts, totals, broadcast_vocab.masses[:, None] / total_mass
            ),
            df,
        )

    if broadcast_vocab.joined_mass:
        is_broadcast = (
            F.col("count") >= int(broadcast_vocab.counts[-1])
            if broadcast_vocab.n_own
            else F.lit(False)
        )
        joined_vocab = vocabulary.where(
            (F.col("count") >= MIN_SYMBOL_COUNT) & ~is_broadcast
        )
        token_positions = encoded.select(
            "row", F.posexplode("rare").alias("place", "key")
        )
        token_positions = workspace.stage(
            skew.join(token_positions, joined_vocab, ["key"])
        )
        schema = ", ".join(["key long", *(f"{state} double" for state in states)])
        joined_counts = workspace.stage(
            joined_vocab.mapInArrow(initialize_counts, schema)
        )

    keys = np.append(
        broadcast_vocab.keys[: broadcast_vocab.n_own],
        END_TOKEN_KEY + 1 + np.arange(N_CLASSES),
    )
    emissions, df = estimate_emissions(
        _random_counts(keys, broadcast_vocab.masses, n_states, seed), joined_counts
    )
    model = HiddenMarkovModel.untrained(emissions)
    for _ in range(iterations):
        train_df = df.where("NOT held_out").coalesce(n_tasks)
        if joined_counts is None:
            counts = expected_counts(train_df, model, window)
        else:
            counts_df = workspace.stage(_sum_expected_counts(train_df, model, window))
            counts, joined_counts = _collect_model_counts(
                counts_df, model
            ), counts_df.where("NOT held").drop("held")
        emissions, df = estimate_emissions(counts[n_states + 1 :], joined_counts)
        model = HiddenMarkovModel.from_counts(counts[: n_states + 1], emissions)
    return model, df


def _random_counts(
    keys: np.ndarray, masses: np.ndarray, n_states: int, seed: int
) -> np.ndarray:
    """Generate initial log-normal counts per symbol and state, deterministic per key whether broadcast or joined."""
    salts = np.random.default_rng(seed).integers(0, 1 << 64, (2, n_states), np.uint64)
    radius, angle = (
        ((spans.mix64(keys.view(np.uint64)[:, None] + salt) >> 12) + 0.5) / (1 << 52)
        for salt in salts
    )
    return masses[:, None] * np.exp(
        np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * angle)
    )


def _sum_expected_counts(
    encoded: DataFrame, model: HiddenMarkovModel, window: int
) -> DataFrame:
    """Sum expected counts per state. ``key`` indexes the model's count matrix if ``held``, else it is a token key."""
    states = _state_names(len(model.start))
    n_model_rows = 1 + len(states) + len(model.emissions)
    model = replace(model, emissions=model.emissions.astype(np.float32))

    def to_batch(
        is_broadcast: bool, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [np.full(len(keys), is_broadcast), keys, *np.float32(counts).T],
            ["held", "key", *states],
        )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model_counts = np.zeros((n_model_rows, len(states)))
        for batch in iter_chunks(batches, "symbols", 8 * RECURSION_TOKENS):
            extended_model, symbols, offsets, keys = _with_joined_symbols(model, batch)
            text_ids, window_indices = expand_ranges(
                np.zeros(len(batch), np.int64), -(-np.diff(offsets) // window)
            )
            window_offsets = np.append(
                offsets[text_ids] + window_indices * window, len(symbols)
            )
            joined_counts = np.zeros((len(keys), len(states)))
            for chunk in chunk_ranges(np.diff(window_offsets), RECURSION_TOKENS):
                counts = extended_model.expected_counts(
                    symbols, window_offsets[chunk.start : chunk.stop + 1]
                )
                model_counts += counts[:n_model_rows]
                joined_counts += counts[n_model_rows:]
            yield to_batch(False, keys, joined_counts)
        nonzero_rows = np.flatnonzero(model_counts.any(axis=1))
        yield to_batch(True, nonzero_rows, model_counts[nonzero_rows])

    input_df = encoded.select(
        *(name for name in ("symbols", "joined") if name in encoded.columns)
    )
    partial_counts = input_df.mapInArrow(
        compute_partial_counts,
        ", ".join(["held boolean, key long", *(f"{s} float" for s in states)]),
    )
    return partial_counts.groupBy("held", "key").agg(
        *(F.sum(state).alias(state) for state in states)
    )


def _collect_model_counts(counts_df: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    states = _state_names(len(model.start))
    model_counts = counts_df.where("held").toArrow()
    count_matrix = np.zeros((1 + len(states) + len(model.emissions), len(states)))
    count_matrix[model_counts["key"].to_numpy()] = np.column_stack(
        columns(model_counts, *states)
    )
    return count_matrix


def _with_likelihoods(encoded: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Replace each text's symbols with their log10 likelihood, ``log_chain``."""
    passthrough_df = encoded.drop("symbols", "joined")
    passthrough_columns = passthrough_df.columns

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "symbols", 8 * RECURSION_TOKENS):
            extended_model, symbols, offsets, _ = _with_joined_symbols(model, batch)
            yield batch.select(passthrough_columns).append_column(
                "log_chain",
                pa.array(extended_model.log10_likelihoods(symbols, offsets)),
            )

    return encoded.mapInArrow(
        score_batches,
        passthrough_df.withColumn("log_chain", F.lit(None).cast("double")).schema,
    )


def _with_joined_symbols(
    model: HiddenMarkovModel, batch: pa.RecordBatch
) -> tuple[HiddenMarkovModel, np.ndarray, np.ndarray, np.ndarray]:
    """Extend `model` with a symbol per joined token; return it with the symbols, text offsets and joined keys."""
    n_broadcast = len(model.emissions)
    symbols, offsets = unpack(batch["symbols"], _symbol_dtype(n_broadcast))
    if "joined" not in batch.column_names:
        return model, symbols, offsets, np.zeros(0, np.int64)
    text_ids, (positions, keys, *emissions) = flatten(batch["joined"])
    keys, first_indices, key_indices = np.unique(
        keys, return_index=True, return_inverse=True
    )
    symbols, rare_indices = symbols.astype(np.intp), np.flatnonzero(
        symbols >= n_broadcast - N_CLASSES
    )
    symbols[
        rare_indices[np.searchsorted(rare_indices, offsets)[text_ids] + positions]
    ] = (n_broadcast + key_indices)
    emissions = np.vstack(
        [model.emissions, np.column_stack(emissions)[first_indices]],
        dtype=model.emissions.dtype,
    )
    return replace(model, emissions=emissions), symbols, offsets, keys


def _symbol_dtype(n_symbols: int) -> type:
    return np.uint16 if n_symbols <= 1 << 16 else np.uint32


def _state_names(n_states: int) -> list[str]:
    return [f"state_{i}" for i in range(n_states)]


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = spans.words(pc.ascii_lower(texts))
    suffixes = words._replace(starts=np.maximum(words.starts, words.stops - 4)).heads()
    keys = words.hashes() << 8 | (suffixes * spans.GOLDEN_GAMMA) >> 56
    return np.insert(
        keys.view(np.int64), words.first[1:], END_TOKEN_KEY
    ), words.first + np.arange(len(words.first))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "text", COUNTING_BYTES):
        keys = np.concatenate(
            [_token_keys(chunk["text"])[0] for chunk in iter_chunks([batch], "text")]
        )
        yield pa.record_batch(
            list(np.unique(keys, return_counts=True)), ["key", "count"]
        )


def _rare_token_sums(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Aggregate each row's non-broadcast tokens into an unknown-token count and the sum of log10(count + 1)."""
    rare_tokens = skew.salted_join(
        encoded.select("row", F.explode("rare").alias("key")),
        vocabulary,
        ["key"],
        "left",
    )
    n_unknown = F.count_if(F.col("count").isNull())
    log_counts = F.sum(F.log10(F.col("count") + 1))
    return rare_tokens.groupBy("row").agg(
        n_unknown.alias("n_unknown"), log_counts.alias("log_rare")
    )
