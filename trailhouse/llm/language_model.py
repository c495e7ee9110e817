"""Score documents with a log-bilinear neural language model.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. The network
predicts token classes called *symbols*: each of the most frequent tokens has a dedicated symbol,
and all others are hashed to shared symbols by their last two characters. Within a symbol,
probability is proportional to smoothed corpus counts, with one pseudocount for unseen words. The
model is therefore normalised over the full vocabulary, which remains a distributed table
regardless of its size.
"""

import copy
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhouse.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    map_texts,
    offsets_to_row_indices,
    row_sums,
    text_batches,
)
from trailhouse.llm.log_bilinear import LogBilinear
from trailhouse.llm.words import (
    Words,
    collect_top_by_weight,
    lookup_vocabulary_indices,
    split_on_whitespace,
)
from trailhouse.session import cut_lineage

END_TOKEN = ""
SMOOTHING = 0.1
CONTEXT = 2
DIMENSIONS = 16
DEDICATED_SYMBOLS = 768
SHARED_SYMBOLS = 256
HEAD_TOKENS = 250_000

# When to average the tasks' networks, in sixteenths of the documents. The early steps are short
# so that the networks' embedding dimensions align before longer stretches of independent training.
_AVERAGING_POINTS = (0, 1, 4, 16)


@dataclass(frozen=True)
class SymbolTable:
    """The bounded subset of the vocabulary that is sent to every task.

    ``head`` lists the most frequent tokens with their ``counts``; its first ``own`` tokens have
    dedicated symbols. ``mass`` is the smoothed count of each symbol.
    """

    head: pa.StringArray
    counts: np.ndarray
    own: int
    mass: np.ndarray

    def examples(
        self, tokens: Words, ranks: np.ndarray, context_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context and target symbols, given the tokens' ``head`` ranks."""
        suffixes = pc.utf8_slice_codeunits(tokens.distinct, -2).dictionary_encode()
        shared_ids = [
            zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()
        ]
        shared_ids = (
            self.own
            + np.array(shared_ids)[suffixes.indices.to_numpy()] % SHARED_SYMBOLS
        )
        symbols = np.where((ranks >= 0) & (ranks < self.own), ranks, shared_ids).astype(
            np.int32
        )
        targets = previous = symbols[tokens.codes]
        contexts = np.empty((len(targets), context_size), np.int32)
        for distance in range(context_size):
            previous = np.roll(previous, 1)
            previous[tokens.edges[:-1]] = len(self.mass)
            contexts[:, distance] = previous
        return contexts, targets


@dataclass(frozen=True)
class LanguageModel:
    """A language model fitted by :func:`fit_language_model`."""

    counts: DataFrame
    train_tokens: int
    vocabulary_size: int
    symbols: SymbolTable
    network: LogBilinear

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

        ``score`` is the full text's log10 probability under the model, and ``base_score`` under
        the smoothed unigram counts alone. Null and empty texts contain only the end token. Rows
        with the same ``doc_id``, including null, are summed as one document. Other columns are
        ignored.

        Texts are never shuffled. Only tokens outside the head are joined to their counts, and they
        are deduplicated per batch to avoid hot keys.
        """
        texts_df = docs_df.select(F.col("doc_id").cast("long"), "text")
        symbols, network = self.symbols, self.network
        partial_scores_df = map_texts(
            texts_df,
            lambda batch: _score_batch(batch, symbols, network),
            "doc_id long, n_tokens long, n_known long, log_counts double, log_context double",
        )
        rare_tokens_df = map_texts(
            texts_df,
            lambda batch: _rare_tokens(batch, symbols),
            "token string, doc_ids array<long>",
        )
        count = F.zeroifnull("count")
        rare_scores_df = rare_tokens_df.join(self.counts, "token", "left").select(
            F.explode("doc_ids").alias("doc_id"),
            (count > 0).cast("long").alias("n_known"),
            F.log10(count + SMOOTHING).alias("log_counts"),
        )
        log_total = F.log10(
            F.lit(self.train_tokens + SMOOTHING * (self.vocabulary_size + 1))
        )
        return (
            partial_scores_df.unionByName(rare_scores_df, allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.sum("n_known").alias("n_known"),
                (F.sum("log_counts") - F.sum("n_tokens") * log_total).alias(
                    "base_score"
                ),
                (F.sum("log_counts") + F.sum("log_context")).alias("score"),
            )
        )


def fit_language_model(
    docs_df: DataFrame,
    context_size: int = CONTEXT,
    dimensions: int = DIMENSIONS,
    dedicated_symbols: int = DEDICATED_SYMBOLS,
    head_tokens: int = HEAD_TOKENS,
    epochs: int = 1,
) -> LanguageModel:
    """Count all tokens in the ``text`` column and train on them for ``epochs`` epochs.

    Each task trains a copy of the network on its partition, and Spark averages the copies. The
    weights therefore depend slightly on how ``docs_df`` is partitioned; the counts don't. Duplicate
    rows are counted each time, and with empty input every token is unseen. ``head_tokens`` limits
    the vocabulary sent to the executors.
    """
    texts_df = docs_df.select("text")
    batch_counts_df = map_texts(texts_df, _count_tokens, "token string, count long")
    counts_df = cut_lineage(
        batch_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    shared_id = F.crc32(F.right("token", F.lit(2))) % SHARED_SYMBOLS
    totals = np.zeros((2, SHARED_SYMBOLS), np.int64)
    symbol_totals_df = counts_df.groupBy(shared_id).agg(F.sum("count"), F.count("*"))
    for symbol, n_tokens, n_distinct in symbol_totals_df.collect():
        totals[:, symbol] = n_tokens, n_distinct

    head = collect_top_by_weight(
        counts_df.withColumn("shared", shared_id), "count", head_tokens
    )
    head = head.sort_by([("count", "descending"), ("token", "ascending")])
    dedicated = head.slice(0, dedicated_symbols)
    dedicated_mass = dedicated["count"].to_numpy() + SMOOTHING
    shared_mass = totals[0] + SMOOTHING * (totals[1] + 1)
    shared_mass -= np.bincount(
        dedicated["shared"].to_numpy(), dedicated_mass, SHARED_SYMBOLS
    )
    mass = np.concatenate([dedicated_mass, shared_mass])
    symbols = SymbolTable(
        head["token"].combine_chunks(), head["count"].to_numpy(), len(dedicated), mass
    )

    network = LogBilinear(mass / mass.sum(), context_size, dimensions)
    bucket = F.pmod(F.xxhash64("text"), F.lit(_AVERAGING_POINTS[-1]))
    steps = list(zip(_AVERAGING_POINTS, _AVERAGING_POINTS[1:])) * epochs
    for step, (start, stop) in enumerate(steps):
        _train_and_average(
            texts_df.filter(bucket.between(start, stop - 1)), symbols, network, step
        )
    return LanguageModel(counts_df, *totals.sum(axis=1).tolist(), symbols, network)


def _tokenize(texts: pa.StringArray) -> Words:
    words = split_on_whitespace(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        np.insert(words.codes, words.edges[1:], len(words.distinct)),
        words.edges + np.arange(len(words.edges)),
    )


def _count_tokens(batch: pa.RecordBatch) -> dict:
    tokens = _tokenize(batch["text"])
    return {"token": tokens.distinct, "count": np.bincount(tokens.codes)}


def _train_and_average(
    texts_df: DataFrame, symbols: SymbolTable, network: LogBilinear, step: int
) -> None:
    """Train one replica per task and update ``network`` in place to their token-weighted mean."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, n_tokens = copy.deepcopy(network), 0
        rng = np.random.default_rng([step, TaskContext.get().partitionId()])
        for batch in text_batches(batches):
            tokens = _tokenize(batch["text"])
            ranks = lookup_vocabulary_indices(tokens.distinct, symbols.head)
            replica.train(*symbols.examples(tokens, ranks, network.context), rng)
            n_tokens += len(tokens.codes)
        if n_tokens:
            state = replica.state.ravel()
            columns = {
                "cell": np.arange(len(state)),
                "tokens": np.full(len(state), n_tokens),
            }
            yield pa.record_batch(columns | {"value": state})

    weighted_mean = F.sum(F.col("value").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    replicas_df = texts_df.mapInArrow(
        train_partition, "cell long, tokens long, value float"
    )
    averaged = replicas_df.groupBy("cell").agg(weighted_mean.alias("value")).toArrow()
    network.state.flat[averaged["cell"].to_numpy()] = averaged["value"].to_numpy()


def _score_batch(
    batch: pa.RecordBatch, symbols: SymbolTable, network: LogBilinear
) -> dict:
    """Compute each document's partial score, excluding the count terms of its rare tokens."""
    tokens = _tokenize(batch["text"])
    ranks = lookup_vocabulary_indices(tokens.distinct, symbols.head)
    contexts, targets = symbols.examples(tokens, ranks, network.context)
    log_context = (
        network.log_probabilities(contexts, targets) - np.log(symbols.mass)[targets]
    )
    log_counts = np.append(np.log10(symbols.counts + SMOOTHING), 0)[ranks]
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(tokens.edges),
        "n_known": row_sums((ranks >= 0)[tokens.codes], tokens.edges),
        "log_counts": row_sums(log_counts[tokens.codes], tokens.edges),
        "log_context": row_sums(log_context, tokens.edges) / np.log(10),
    }


def _rare_tokens(batch: pa.RecordBatch, symbols: SymbolTable) -> dict:
    """Return each token outside the head, with one document id per occurrence."""
    tokens = _tokenize(batch["text"])
    is_rare = lookup_vocabulary_indices(tokens.distinct, symbols.head) < 0
    positions = np.flatnonzero(is_rare[tokens.codes])
    pairs = np.sort(
        tokens.codes[positions].astype(np.int64) << 32
        | offsets_to_row_indices(tokens.edges)[positions]
    )
    sizes = np.bincount(pairs >> 32, minlength=len(is_rare))[is_rare]
    doc_ids = to_list_array(
        batch["doc_id"].take(pairs & 0xFFFFFFFF), sizes_to_offsets(sizes)
    )
    return {"token": tokens.distinct.filter(is_rare), "doc_ids": doc_ids}
