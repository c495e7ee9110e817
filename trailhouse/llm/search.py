"""Exact top-k search by inner product, with term-at-a-time accumulation.

The corpus is hash-partitioned into shards and the queries into blocks, both of bounded size. Each
task processes a (shard, block) pair and builds an inverted index of the shard. For each query, it
accumulates weighted postings term by term into a dense score array, then selects the top k with a
partial sort. Spark merges the per-shard results. Nothing is pruned, broadcast or collected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.llm.arrays import get_offsets, offsets_to_row_indices, row_sums
from trailhouse.session import shuffle_partitions

TOP_K = 10
SCALE = 1024
SHARD_ROWS = 16_000
BLOCK_QUERIES = 16_000

_TOP_K_SCHEMA = "query_id long, vec_id long, score long"


def quantise_embeddings(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Quantise dense ``embedding`` rows into sparse ``vec_id``, ``terms`` and ``weights`` rows.

    Each component ``x`` becomes a term (its index) with weight ``floor(scale * x)``; zero weights
    are omitted. Vectors that are null or have a null or non-finite component are dropped.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))

    def quantise_component(x: Column, index: Column) -> Column:
        return F.struct(index.alias("terms"), F.floor(x * scale).alias("weights"))

    entries = F.filter(
        F.transform(embedding, quantise_component), lambda entry: entry["weights"] != 0
    )
    sparse_df = vectors.filter(is_finite).select("vec_id", entries.alias("entries"))
    return sparse_df.select("vec_id", "entries.terms", "entries.weights")


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = TOP_K,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs need ``vec_id`` and the equal-length integer arrays ``terms`` and ``weights``;
    other columns are ignored. Every row except the query itself is a candidate, even with no terms
    in common, and ties are broken by the smaller id. Rows containing nulls are dropped. Duplicate
    ids on either side are deduplicated, keeping the highest score. Raises an error if the vectors
    are large enough that a score could overflow 64 bits.
    """
    queries = _filter_valid_vectors(queries)
    corpus = _filter_valid_vectors(corpus)
    num_blocks = max(1, -(-queries.count() // block_queries))
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = max(-(-parallelism // num_blocks), -(-corpus.count() // shard_rows))
    num_partitions = shuffle_partitions(corpus.sparkSession)

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed_df = df.withColumn(
            bucket_col, F.pmod(F.hash("vec_id"), F.lit(num_buckets))
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated_df.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    shard_top_k_df = (
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            partition_and_replicate(corpus, "shard", num_shards, "block", num_blocks)
        )
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k), _TOP_K_SCHEMA
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = shard_top_k_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    terms, weights = (F.col(name).cast("array<long>") for name in ("terms", "weights"))
    is_valid = (F.size(terms) == F.size(weights)) & F.forall(
        F.concat(terms, weights), F.isnotnull
    )
    typed_cols = [F.col("vec_id").cast("long"), terms, weights]
    return (
        df.filter(is_valid)
        .select(typed_cols)
        .toDF("vec_id", "terms", "weights")
        .dropna()
    )


class _SparseRows:
    """Sparse vectors sorted by id. Rows ``starts[i]:starts[i + 1]`` share the id ``ids[i]``."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("vec_id")
        terms = table["terms"].combine_chunks()
        self.edges = get_offsets(terms)
        self.terms = terms.flatten().to_numpy()
        self.weights = table["weights"].combine_chunks().flatten().to_numpy()
        self.ids, starts = np.unique(table["vec_id"].to_numpy(), return_index=True)
        self.starts = np.append(starts, len(table))
        self.longest = np.sqrt(
            row_sums(self.weights.astype(float) ** 2, self.edges).max(initial=0)
        )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    queries = _SparseRows(block)
    corpus = _SparseRows(shard)
    if queries.longest * corpus.longest >= 2.0**63:
        raise OverflowError("the weights are too large for scores of 64 bits")
    term_order = np.argsort(corpus.terms, kind="stable")
    terms, row_indices, weights = (
        corpus.terms[term_order],
        offsets_to_row_indices(corpus.edges)[term_order],
        corpus.weights[term_order],
    )
    row_indices = row_indices.astype(np.intp)
    posting_starts, posting_ends = (
        np.searchsorted(terms, queries.terms, side) for side in ("left", "right")
    )

    def score_query(query_row: int) -> np.ndarray:
        scores = np.zeros(len(shard), np.int64)
        for term_index in range(queries.edges[query_row], queries.edges[query_row + 1]):
            postings = slice(posting_starts[term_index], posting_ends[term_index])
            np.add.at(
                scores,
                row_indices[postings],
                queries.weights[term_index] * weights[postings],
            )
        return np.maximum.reduceat(scores, corpus.starts[:-1])

    results = [np.zeros((3, 0), np.int64)]
    for query_id, start, stop in zip(queries.ids, queries.starts, queries.starts[1:]):
        is_candidate = corpus.ids != query_id
        scores = np.max(
            [score_query(query_row) for query_row in range(start, stop)], axis=0
        )[is_candidate]
        top_indices = _top_k_indices(scores, k)
        results.append(
            [
                np.full(len(top_indices), query_id),
                corpus.ids[is_candidate][top_indices],
                scores[top_indices],
            ]
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.append(
        np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)
    )[:k]
