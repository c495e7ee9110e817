"""Near-duplicate detection with SimHash, using Golay-code fuzzy hashing to generate candidates.

Fingerprints are deduplicated first, so exact duplicates add no comparison cost. Distinct
fingerprints are bucketed by the blocking keys from :mod:`trailhouse.llm.golay`. Large buckets are
split into blocks that are verified in separate tasks, and each task emits only a spanning forest
of its edges.

Keys, blocks, edges and groups all grow with the corpus, so they use sort-merge joins. Otherwise
Spark would broadcast those it estimates to be small, as hash tables several times their size.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.llm.arrays import (
    get_offsets,
    offsets_to_row_indices,
    ranges,
    slice_by_size,
    apply_text_udf,
)
from trailhouse.llm.golay import MAX_DISTANCE, fuzzy_keys
from trailhouse.operators.graphs import connected_components
from trailhouse.operators.joins import salted_left_join
from trailhouse.session import cut_lineage, shuffle_partitions

SHINGLE_WORDS = 3
SEED = 42
BLOCK_SIZE = 2_000

_PAIRS_PER_STEP = 1 << 20


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of each full text, as a long.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, counting duplicates. Text shorter than a shingle is
    treated as a single shingle, and text that is null or has no words gets fingerprint 0.
    """

    def compute_fingerprints(texts: pa.StringArray) -> pa.Array:
        packed = [
            _fingerprint(data, shingle_words)
            for data in texts.cast("binary").to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(packed), np.int64))

    return apply_text_udf(compute_fingerprints, "long", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. Texts
    with no words are matched like any others. Duplicate rows are preserved, ``component_id`` is
    null only if every id in the component is null, and other columns are ignored.
    """
    hashed_df = cut_lineage(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    min_doc_id = F.min("doc_id").alias("first")
    doc_count = F.count("*").alias("count")
    distinct_df = cut_lineage(
        hashed_df.groupBy("fingerprint").agg(min_doc_id, doc_count)
    )
    roots_df = connected_components(
        near_duplicate_edges(distinct_df, max_distance, block_size)
    )
    membership_df = cut_lineage(
        distinct_df.join(
            roots_df.hint("merge"), F.col("fingerprint") == F.col("node"), "left"
        ).select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    components_df = membership_df.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    labels_df = salted_left_join(
        membership_df, components_df, ["root"], "fingerprint", merge=True
    )
    result_df = salted_left_join(
        hashed_df, labels_df, ["fingerprint"], "doc_id", sizes=distinct_df, merge=True
    )
    return result_df.select("doc_id", "fingerprint", "component_id")


def near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``source``, ``target`` edges with the same connectivity as all near-duplicate pairs.

    Values of ``fingerprint`` must be distinct. ``block_size`` only affects how work is partitioned.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    num_partitions = shuffle_partitions(fingerprints.sparkSession)
    partitioned_df = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    keyed_df = partitioned_df.mapInArrow(
        _add_blocking_keys, "key long, fingerprint long"
    )
    buckets_df = cut_lineage(keyed_df.groupBy("key").count().filter(F.col("count") > 1))
    # Spark underestimates the keys at one per fingerprint and would otherwise broadcast them all.
    members_df = salted_left_join(
        keyed_df, buckets_df, ["key"], "fingerprint", sizes=buckets_df, merge=True
    )
    blocks_df = cut_lineage(
        members_df.filter(F.col("count").isNotNull())
        .withColumn("blocks", F.ceil(F.col("count") / block_size))
        .groupBy(
            "key", "blocks", F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block")
        )
        .agg(F.collect_list("fingerprint").alias("left"))
    )
    later_block = F.explode(F.sequence(F.col("block") + 1, F.col("blocks") - 1)).alias(
        "block"
    )
    cross_block_df = (
        blocks_df.filter(F.col("block") + 1 < F.col("blocks"))
        .select("key", later_block, F.col("left").alias("right"))
        .join(blocks_df.filter(F.col("block") > 0).hint("merge"), ["key", "block"])
    )
    within_block_df = blocks_df.select("left", F.col("left").alias("right"))
    block_pairs_df = within_block_df.union(cross_block_df.select("left", "right"))
    return block_pairs_df.mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, max_distance),
        "source long, target long",
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _add_blocking_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys, row_indices = fuzzy_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    forest = np.zeros((2, 0), np.int64)
    for batch in batches:
        for edges in _find_near_pairs(batch["left"], batch["right"], max_distance):
            forest = _to_star_edges(np.hstack([forest, edges]))
            if forest.shape[1] > _PAIRS_PER_STEP // 16:
                yield pa.record_batch(list(forest), ["source", "target"])
                forest = forest[:, :0]
    yield pa.record_batch(list(forest), ["source", "target"])


def _find_near_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield near-duplicate pairs from corresponding left and right blocks, in bounded chunks."""
    left_values = left.flatten().to_numpy()
    right_values = right.flatten().to_numpy()
    row_indices = offsets_to_row_indices(get_offsets(left))
    right_offsets = get_offsets(right)
    starts = right_offsets[row_indices]
    pair_counts = np.diff(right_offsets)[row_indices]
    for chunk in slice_by_size(pair_counts, _PAIRS_PER_STEP):
        sources = np.repeat(left_values[chunk], pair_counts[chunk])
        targets = right_values[ranges(starts[chunk], pair_counts[chunk])]
        distance = np.bitwise_count((sources ^ targets).view(np.uint64))
        is_match = (distance <= max_distance) & (distance > 0)
        yield np.stack([sources[is_match], targets[is_match]])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return edges from each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
