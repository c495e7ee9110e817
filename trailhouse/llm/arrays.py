"""Helpers for running vectorized code on size-bounded batches and working with ragged arrays."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 6 << 20

T = TypeVar("T")


def apply_text_udf(
    func: Callable[[pa.StringArray], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF. Texts are never split, and nulls become empty strings."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            texts = _fill_null_texts(texts)
            for row_slice in slice_by_size(np.diff(get_offsets(texts)), BATCH_BYTES):
                yield func(texts[row_slice])

    return F.arrow_udf(apply, return_type)(text)


def map_texts(
    docs_df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map ``func``, which returns a dict of columns, over the :func:`text_batches` of ``docs_df``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(batch)) for batch in text_batches(batches))

    return docs_df.mapInArrow(apply, schema)


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``BATCH_BYTES`` of ``text`` each. Null texts become empty strings."""
    for batch in batches:
        texts = _fill_null_texts(batch["text"])
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
        for row_slice in slice_by_size(np.diff(get_offsets(texts)), BATCH_BYTES):
            yield batch[row_slice]


def cache_per_worker(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast ``value`` and return a getter that deserializes it once per Python worker.

    Any caches on the worker's copy therefore persist across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_worker_copy() -> T:
        if "copy" not in broadcast.value:
            broadcast.value["copy"] = cloudpickle.loads(broadcast.value["packed"])
        return broadcast.value["copy"]

    return get_worker_copy


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into balanced slices whose total size exceeds ``limit`` by at most one row."""
    if not len(sizes):
        return []
    offsets = sizes_to_offsets(sizes)
    num_slices = max(1, -(-int(offsets[-1]) // limit))
    boundaries = np.searchsorted(
        offsets[:-1], offsets[-1] * np.arange(num_slices) // num_slices
    )
    boundaries = np.unique(np.append(boundaries, len(sizes))).tolist()
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets: the start of each row, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for all rows."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def get_offsets(array: pa.ListArray | pa.StringArray) -> np.ndarray:
    """Return zero-based row offsets, in elements for lists and in bytes for strings."""
    if not len(array):
        return np.zeros(1, np.int32)
    raw_offsets = np.frombuffer(
        array.buffers()[1], np.int32, len(array) + 1, 4 * array.offset
    )
    return raw_offsets - raw_offsets[0]


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element, given the row offsets."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row, returning 0 for empty rows."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def expand_codes(
    codes: np.ndarray, offsets: np.ndarray, dictionary: pa.ListArray
) -> pa.ListArray:
    """Replace each code with the elements of ``dictionary[code]``, returning one list per row."""
    expanded = dictionary.take(codes)
    return to_list_array(expanded.flatten(), get_offsets(expanded)[offsets])


def text_bytes(texts: pa.StringArray | pa.BinaryArray) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of ``texts``."""
    size = int(get_offsets(texts)[-1])
    if not size:
        return np.zeros(0, np.uint8)
    start_offset = np.frombuffer(texts.buffers()[1], np.int32, 1, 4 * texts.offset)[0]
    return np.frombuffer(texts.buffers()[2], np.uint8, size, int(start_offset))


def split_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Split ``data`` at ``offsets`` into a string or binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named columns into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def _fill_null_texts(texts: pa.Array) -> pa.StringArray:
    return pc.fill_null(texts.cast(pa.string()), "")
