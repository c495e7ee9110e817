"""Store a corpus as a single token ID stream, ordered by ``doc_id``, in Re-Pair compressed shards.

The directory holds two Parquet tables, so Spark commits complete files on any file system:

``shards``
    One row per shard of complete documents: its partition (``part``) and ``offset`` within it,
    ``n_tokens``, ``doc_ids`` with their token counts (``doc_tokens``), and the grammar's
    ``terminals``, ``rules``, ``lengths`` and ``sequence``. The last three are bit-packed: a 1-byte
    bit width, a 4-byte count, then the values, all little-endian.
``parts``
    The global ``start`` offset of each partition (the output of one task). Written last.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.llm.arrays import (
    sizes_to_offsets,
    split_bytes,
    to_list_array,
    get_offsets,
    cache_per_worker,
    slice_by_size,
    text_batches,
)
from trailhouse.llm.re_pair import Grammar, compress

SHARD_TOKENS = 1 << 19

Encoder = Callable[[pa.StringArray], pa.ListArray]

_SHARD_SCHEMA = (
    "part long, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "terminals long, rules binary, lengths binary, sequence binary"
)
_PARTITION_OFFSET_SCHEMA = "part long, start long"


def write_token_files(
    docs: DataFrame,
    path: str,
    encode: Encoder,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write to a new directory at ``path``.

    Null and empty texts produce only ``end_id``. Null document IDs sort first, and rows with
    duplicate IDs are all written, ordered by text. A document longer than ``shard_tokens`` produces
    an oversized shard. Other columns are ignored, and empty input produces an empty stream.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(spark, encode)

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in text_batches(batches):
            encoded = get_encoder()(batch["text"])
            for rows in slice_by_size(np.diff(get_offsets(encoded)) + 1, shard_tokens):
                doc_offsets = get_offsets(encoded[rows])
                ids = np.insert(
                    encoded[rows].flatten().to_numpy(), doc_offsets[1:], end_id
                )
                metadata = {
                    "part": batch["part"][0].as_py(),
                    "offset": offset,
                    "n_tokens": len(ids),
                }
                yield _build_shard_row(
                    metadata,
                    batch["doc_id"][rows],
                    np.diff(doc_offsets) + 1,
                    compress(ids),
                )
                offset += len(ids)

    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    sorted_docs.mapInArrow(encode_shards, _SHARD_SCHEMA).write.parquet(
        f"{path}/shards", compression="none"
    )
    # Collects only one row per write task.
    sizes = (
        _read_shards(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
        .toArrow()
    )
    sizes = sizes.sort_by("part")
    partition_offsets = pa.table(
        {
            "part": sizes["part"],
            "start": sizes_to_offsets(sizes["size"].to_numpy())[:-1],
        }
    )
    spark.createDataFrame(partition_offsets).coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    Token IDs are packed as little-endian unsigned 32-bit integers.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            doc_offsets = sizes_to_offsets(shard["doc_tokens"])
            ids = _unpack_grammar(shard).expand().astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": split_bytes(ids, 4 * doc_offsets, pa.binary()),
                }
            )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_shards_with_offsets(spark, path).mapInArrow(decode_documents, schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read tokens in ``[start, stop)``, returning a ``start`` offset and packed ``ids`` per shard.

    Only the symbols that overlap the range are expanded.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            slice_start = max(start, shard["start"])
            ids = _unpack_grammar(shard).expand(
                slice_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch(
                {"start": [slice_start], "ids": [ids.astype("<u4").tobytes()]}
            )

    slice_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    overlapping_shards = _read_shards_with_offsets(spark, path).filter(
        F.greatest("start", F.lit(start)) < slice_end
    )
    return overlapping_shards.mapInArrow(decode_range, "start long, ids binary")


def pack_bits(values: np.ndarray) -> bytes:
    """Bit-pack unsigned integers below 2**32, using the bit width of the largest value."""
    width = int(values.max(initial=0)).bit_length()
    bits = np.unpackbits(
        values.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    header = bytes([width]) + values.size.to_bytes(4, "little")
    return header + np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_bits(packed: bytes) -> np.ndarray:
    """Decode integers packed by :func:`pack_bits`."""
    width = packed[0]
    count = int.from_bytes(packed[1:5], "little")
    payload_bits = np.unpackbits(np.frombuffer(packed, np.uint8)[5:], bitorder="little")
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = payload_bits[: count * width].reshape(count, width)
    return np.packbits(bits, bitorder="little").view("<u4")


def _build_shard_row(
    metadata: dict[str, int],
    doc_ids: pa.Array,
    doc_tokens: np.ndarray,
    grammar: Grammar,
) -> pa.RecordBatch:
    list_offsets = sizes_to_offsets([len(doc_ids)])
    return pa.record_batch(
        {name: [value] for name, value in metadata.items()}
        | {
            "doc_ids": to_list_array(doc_ids, list_offsets),
            "doc_tokens": to_list_array(doc_tokens.astype(np.int64), list_offsets),
            "terminals": [grammar.terminals],
            "rules": [pack_bits(grammar.rules.ravel())],
            "lengths": [pack_bits(grammar.lengths)],
            "sequence": [pack_bits(grammar.sequence)],
        }
    )


def _unpack_grammar(shard: dict) -> Grammar:
    rules = unpack_bits(shard["rules"]).reshape(-1, 2)
    lengths = unpack_bits(shard["lengths"])
    return Grammar(shard["terminals"], rules, lengths, unpack_bits(shard["sequence"]))


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(
        batch.slice(row, 1).to_pylist()
        for batch in batches
        for row in range(len(batch))
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    partition_offsets = F.broadcast(
        spark.read.schema(_PARTITION_OFFSET_SCHEMA).parquet(f"{path}/parts")
    )
    shards = _read_shards(spark, path).join(partition_offsets, "part")
    return shards.withColumn("start", F.col("start") + F.col("offset"))
