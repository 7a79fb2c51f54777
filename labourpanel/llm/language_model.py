"""Score texts with a log-bilinear language model that is trained on the corpus itself.

The network predicts *symbols*: the most frequent tokens each get their own, and the rest are hashed into classes by
suffix. A token's probability is its symbol's probability times its smoothed share of the symbol's count. The
distribution is normalised over the whole vocabulary, regardless of size, with one unknown token per class.

Token counts cover all training texts and are kept in a DataFrame. Only the size-limited head of the vocabulary is
broadcast, which keeps frequent tokens out of every shuffle; tail tokens are looked up with a join. The network is
trained on all distinct training texts, in groups of bounded size whose weights are averaged in Spark. Group
assignment depends only on the texts, so the model is independent of input partitioning.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourpanel.llm import log_bilinear
from labourpanel.llm.text import chunk_batches, slice_by_size, tokenise_whitespace
from labourpanel.session import materialise

# End-of-document token. A space cannot collide with a real token.
END_TOKEN = " "

# Additive smoothing constant, applied to every count.
SMOOTHING = 0.5

# Symbol ID layout: the end symbol, then CLASSES hash buckets keyed on the last ENDING characters, then up to
# SHORTLIST tokens that occur at least SHORTLIST_COUNT times.
CLASSES = 512
ENDING = 2
SHORTLIST = 1535
SHORTLIST_COUNT = 5

# Limits on the broadcast vocabulary head: number of tokens, and bytes per token.
HEAD_TOKENS = 1 << 18
HEAD_TOKEN_BYTES = 64

# Tokens per training task. Each wave of tasks starts from the previous wave's averaged weights and scales up by
# a factor of WAVE_GROWTH.
GROUP_TOKENS = 2_000_000
WAVE_GROWTH = 8

LEARNING_RATE = 0.1

# Maximum number of epochs for a corpus smaller than one group.
MAX_PASSES = 3

# Weights are quantised to integer multiples of this before averaging, so summation order cannot affect the result.
RESOLUTION = 2.0**-20


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary statistics: the ``count`` per training ``token`` and the smoothed count per symbol (``masses``)."""

    counts: DataFrame
    head: pa.Table
    masses: np.ndarray
    tokens: int
    distinct: int

    @property
    def frequencies(self) -> np.ndarray:
        return self.masses / self.masses.sum()


def _hash_token_to_class(token: str) -> int:
    return 1 + zlib.crc32(token[-ENDING:].encode()) % CLASSES


def _count_chunk_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = tokenise_whitespace(batch["text"])
        tokens = pa.concat_arrays(
            [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
        )
        yield pa.record_batch(
            {
                "token": tokens,
                "count": np.append(np.bincount(words.codes), batch.num_rows),
            }
        )


def build_vocabulary(train_df: DataFrame) -> Vocabulary:
    """Count the tokens in the ``text`` column and assign their symbol IDs."""
    partial_counts = train_df.select("text").mapInArrow(
        _count_chunk_tokens, "token string, count long"
    )
    counts = materialise(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    suffix_class = 1 + F.crc32(F.right("token", F.lit(ENDING)).cast("binary")) % CLASSES
    symbol = (
        F.when(F.col("token") == END_TOKEN, log_bilinear.END_SYMBOL)
        .otherwise(suffix_class)
        .alias("symbol")
    )
    magnitude = F.floor(4 * F.log2("count")).alias("magnitude")
    histogram = (
        counts.groupBy(symbol, magnitude)
        .agg(F.sum("count").alias("count"), F.count("*").alias("kinds"))
        .toArrow()
    )
    symbols, magnitudes, totals, distinct_counts = (
        np.asarray(column, np.int64) for column in histogram.columns
    )

    cumulative_distinct = np.cumsum(np.bincount(magnitudes, distinct_counts)[::-1])
    in_head = (magnitude >= int((cumulative_distinct > HEAD_TOKENS).sum())) & (
        F.octet_length("token") <= HEAD_TOKEN_BYTES
    )
    head = (
        counts.filter(in_head & (F.col("token") != END_TOKEN))
        .select("token", "count", symbol)
        .toArrow()
    )
    head = head.sort_by([("count", "descending"), ("token", "ascending")])
    head_symbols = np.asarray(head["symbol"], np.int64).copy()
    head_counts = np.asarray(head["count"], np.int64)
    shortlist_size = min(SHORTLIST, int((head_counts >= SHORTLIST_COUNT).sum()))

    masses = (
        np.bincount(
            symbols,
            totals + SMOOTHING * distinct_counts * (symbols != log_bilinear.END_SYMBOL),
            1 + CLASSES,
        )
        + SMOOTHING
    )
    masses -= np.bincount(
        head_symbols[:shortlist_size],
        head_counts[:shortlist_size] + SMOOTHING,
        1 + CLASSES,
    )
    masses = np.append(masses, head_counts[:shortlist_size] + SMOOTHING)
    head_symbols[:shortlist_size] = 1 + CLASSES + np.arange(shortlist_size)
    head = pa.table(
        {
            "token": head["token"],
            "count": head_counts,
            "symbol": head_symbols.astype(np.uint16),
        }
    )
    return Vocabulary(
        counts, head, masses, int(totals.sum()), int(distinct_counts.sum())
    )


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths)).astype(np.int32)


def _encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text as ``symbols``, with count statistics for head tokens and the remaining tokens in ``tail``."""
    broadcast_head = documents.sparkSession.sparkContext.broadcast(vocabulary.head)
    end_mass = vocabulary.masses[log_bilinear.END_SYMBOL]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = broadcast_head.value
        token_to_index = {
            token: index
            for index, token in enumerate(head["token"].to_numpy().tolist())
        }
        head_symbols = np.append(head["symbol"], 0).astype(np.uint16)
        head_log_counts = np.append(np.log10(np.asarray(head["count"]) + SMOOTHING), 0)
        for batch in chunk_batches(batches):
            words = tokenise_whitespace(batch["text"])
            num_rows = batch.num_rows
            distinct_tokens, row_indices = words.spellings(), words.owners()
            head_indices = np.array(
                [token_to_index.get(token, -1) for token in distinct_tokens], np.int64
            )
            symbols, missing_codes = head_symbols[head_indices], np.flatnonzero(
                head_indices < 0
            )
            symbols[missing_codes] = [
                _hash_token_to_class(distinct_tokens[code])
                for code in missing_codes.tolist()
            ]
            sequence = np.insert(
                symbols[words.codes], np.cumsum(words.lengths), log_bilinear.END_SYMBOL
            )
            buffers = [
                None,
                pa.py_buffer(_lengths_to_offsets(2 * (words.lengths + 1))),
                pa.py_buffer(sequence),
            ]
            in_tail = (head_indices < 0)[words.codes]
            tail_lengths = np.bincount(row_indices[in_tail], minlength=num_rows)
            yield pa.record_batch(
                {
                    "carried": batch["carried"],
                    "symbols": pa.Array.from_buffers(pa.binary(), num_rows, buffers),
                    "n_known": words.lengths - tail_lengths + int(end_mass > SMOOTHING),
                    "log_counts": np.bincount(
                        row_indices,
                        head_log_counts[head_indices][words.codes],
                        num_rows,
                    )
                    + math.log10(end_mass),
                    "tail": pa.ListArray.from_arrays(
                        _lengths_to_offsets(tail_lengths),
                        words.distinct.take(words.codes[in_tail]),
                    ),
                }
            )

    passthrough_type = documents.schema["carried"].dataType.simpleString()
    schema = f"carried {passthrough_type}, symbols binary, n_known long, log_counts double, tail array<string>"
    return materialise(
        documents.mapInArrow(encode_batches, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )


def _decode_symbols(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(encoded.to_pylist()), np.uint16)


def _train_and_average(
    groups_df: DataFrame,
    start: log_bilinear.Weights,
    frequencies: np.ndarray,
    rate: float,
    num_epochs: int,
    seed: int,
) -> log_bilinear.Weights:
    """Train one model per group from the same initial weights, then average the trained weights."""

    def train_group(group: pa.Table) -> pa.Table:
        symbols = _decode_symbols(group.sort_by("symbols")["symbols"])
        trained_weights = log_bilinear.train(
            start,
            symbols,
            frequencies,
            rate,
            num_epochs,
            seed + group["group"][0].as_py(),
        )
        quantised_weights = np.rint(trained_weights.flat() / RESOLUTION).astype(
            np.int64
        )
        return pa.table(
            {"cell": np.arange(len(quantised_weights)), "steps": quantised_weights}
        )

    weights_df = groups_df.groupBy("group").applyInArrow(
        train_group, "cell long, steps long"
    )
    mean_weights = (
        weights_df.groupBy("cell")
        .agg((F.sum("steps") / F.count("*")).alias("steps"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        start.replaced(np.asarray(mean_weights["steps"]) * RESOLUTION)
        if mean_weights.num_rows
        else start
    )


def _train(
    sequences_df: DataFrame, vocabulary: Vocabulary, seed: int
) -> log_bilinear.Weights:
    num_groups = vocabulary.tokens // GROUP_TOKENS + 1
    num_epochs = min(MAX_PASSES, math.ceil(GROUP_TOKENS / max(vocabulary.tokens, 1)))
    groups_df = sequences_df.select(
        "symbols", F.pmod(F.xxhash64("symbols"), F.lit(num_groups)).alias("group")
    )
    weights = log_bilinear.initialise_weights(len(vocabulary.masses), seed)
    wave_end = 0
    rate = LEARNING_RATE
    while wave_end < num_groups:
        wave_start = wave_end
        wave_end = max(wave_end * WAVE_GROWTH, 1)
        wave_df = groups_df.filter(
            F.col("group").between(wave_start, wave_end - 1)
        ).distinct()
        repartitioned_df = wave_df.repartition(
            min(wave_end, num_groups) - wave_start, "group"
        )
        weights = _train_and_average(
            repartitioned_df, weights, vocabulary.frequencies, rate, num_epochs, seed
        )
        rate = LEARNING_RATE / 2
    return weights


def _sum_symbol_scores(
    encoded_df: DataFrame, vocabulary: Vocabulary, weights: log_bilinear.Weights
) -> Column:
    """Return a column that sums log10(probability / smoothed count) over each text's ``symbols``."""
    frequencies = vocabulary.frequencies
    log_masses = np.log(vocabulary.masses)
    log_normalisers = encoded_df.sparkSession.sparkContext.broadcast(
        log_bilinear.compute_log_normalisers(weights, frequencies)
    )

    def score_sequences(sequences: pa.Array) -> pa.Array:
        lengths = np.asarray(pc.binary_length(sequences), np.int64) // 2
        scores = np.zeros(len(lengths))
        for chunk in slice_by_size(lengths, GROUP_TOKENS):
            symbols = _decode_symbols(sequences[chunk])
            log_probs = log_bilinear.compute_log_probabilities(
                weights, frequencies, log_normalisers.value, symbols
            )
            scores[chunk] = np.add.reduceat(
                log_probs - log_masses[symbols],
                _lengths_to_offsets(lengths[chunk])[:-1],
            )
        return pa.array(scores / math.log(10))

    return F.arrow_udf(score_sequences, "double")("symbols")


def score_documents(documents: DataFrame, held_out: Column, seed: int = 0) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10 probabilities
    of the whole text: ``base_score`` from the smoothed unigram baseline and ``score`` from the model. The model
    score is also reported as per-token ``perplexity``.

    The output has one row per input row, regardless of ID. A null or empty text consists of just the end token, and
    a null ``held_out`` is treated as false. Duplicate texts all contribute to the token counts, but are deduplicated
    for network training. With no training documents, the symbol distribution is uniform. Empty input returns no
    rows. Other columns are ignored.
    """
    passthrough = F.struct(
        F.col("doc_id").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    prepared_df = documents.select(
        passthrough.alias("carried"), F.make_valid_utf8("text").alias("text")
    )
    is_training = ~F.col("carried.held_out")
    vocabulary = build_vocabulary(prepared_df.filter(is_training))
    encoded_df = _encode_documents(prepared_df, vocabulary)
    weights = _train(encoded_df.filter(is_training), vocabulary, seed)

    tail_df = encoded_df.select("row", F.explode("tail").alias("token")).join(
        vocabulary.counts, "token", "left"
    )
    tail_log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING).cast(
        "decimal(18,15)"
    )
    tail_stats_df = tail_df.groupBy("row").agg(
        F.count("count").alias("tail_known"), F.sum(tail_log_count).alias("tail_logs")
    )
    scored_df = encoded_df.withColumns(
        {
            "n_tokens": F.expr("length(symbols) div 2"),
            "by_symbols": _sum_symbol_scores(encoded_df, vocabulary, weights),
        }
    )
    log_counts = F.col("log_counts") + F.coalesce(
        F.col("tail_logs").cast("double"), F.lit(0.0)
    )
    total_mass = vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1)
    score = log_counts + F.col("by_symbols")
    return scored_df.join(tail_stats_df, "row", "left").select(
        "carried.*",
        "n_tokens",
        (F.col("n_known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * math.log10(total_mass)).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )
