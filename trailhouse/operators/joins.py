"""Joins and row expansion that keep partitions balanced under key skew."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.session import cut_lineage, shuffle_partitions

MIN_SLICE_ROWS = 500
MAX_IN_LIST_VALUES = 2_000
MAX_BROADCAST_KEYS = 5_000_000
FILTER_WORDS = 5_000_000
COPIES_PER_CHUNK = 10_000


def find_hot_keys(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``_hash`` of each key too large for one task, and the ``_slices`` it needs.

    ``sizes`` holds the row ``count`` per key. A slice is a quarter of an average partition, so
    there are at most four hot keys and eight slices per shuffle partition, regardless of skew.
    """
    avg_partition_rows = sizes.agg(F.sum("count")).scalar() / shuffle_partitions(
        sizes.sparkSession
    )
    slice_rows = F.greatest(avg_partition_rows / 4, F.lit(MIN_SLICE_ROWS))
    return (
        sizes.filter(F.col("count") > MIN_SLICE_ROWS)
        .groupBy(F.xxhash64(*keys).alias("_hash"))
        .agg(F.max("count").alias("count"))
        .select(
            "_hash", F.ceil(F.col("count") / slice_rows).cast("int").alias("_slices")
        )
        .filter(F.col("_slices") > 1)
    )


def salted_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    sizes: DataFrame | None = None,
    by_split: bool = True,
    merge: bool = False,
) -> DataFrame:
    """Left join ``rows`` to ``lookup`` on ``keys``, salting the hot keys of ``rows`` across tasks.

    Only the lookup rows of hot keys are replicated. Pass a precomputed row ``count`` per key as
    ``sizes`` to avoid an extra pass over ``rows``.

    A row's salt is derived from ``salt_by`` and its input split, so duplicate rows are distributed
    too and task retries are deterministic. Without ``by_split``, skew from duplicate rows is left
    to adaptive query execution, but filters on the result can be pushed down to the scan.

    ``merge`` forces a sort-merge join so that neither side is broadcast. Use it when Spark greatly
    underestimates their size.
    """
    hot_keys = F.broadcast(
        find_hot_keys(rows.groupBy(*keys).count() if sizes is None else sizes, keys)
    )
    hash_matches = F.xxhash64(*keys) == F.col("_hash")
    num_slices = F.coalesce("_slices", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, hash_matches, "left")
            .withColumn("_salt", salt)
            .drop(*hot_keys.columns)
        )

    salted_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_slices - 1)))
    salt_hash = F.hash(salt_by, F.spark_partition_id()) if by_split else F.hash(salt_by)
    salted_rows = add_salt(rows, F.pmod(salt_hash, num_slices))
    salted_lookup = salted_lookup.hint("merge") if merge else salted_lookup
    return salted_rows.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_matching(rows: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Return the rows whose ``column`` value appears in the same column of ``lookup``.

    A short list of values becomes an IN filter that is pushed down to the scan. A long list uses
    a semi join, where adaptive query execution handles any skew.
    """
    collected = lookup.select(column).take(MAX_IN_LIST_VALUES + 1)
    if len(collected) > MAX_IN_LIST_VALUES:
        values = cut_lineage(lookup.select(column))
        return rows.join(values, column, "left_semi").select(rows.columns)
    return rows.filter(F.col(column).isin({value for (value,) in collected}))


def prefilter_by_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``existing`` rows that share a key with ``incoming``, plus some false positives.

    This avoids shuffling the full history during a load. The incoming keys are broadcast as a
    Bloom filter of at most ``FILTER_WORDS`` 64-bit words, in which a key sets four bits of one
    word. The false positive rate is under 0.1% for 5 million keys, and about 5% for 50 million.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    masks = (F.call_function("shiftleft", one, position) for position in bit_positions)
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bloom_filter = incoming.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        key_mask.bitwiseAND(F.col("_bits")) == key_mask
    )
    return existing.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def repeat_rows(rows: DataFrame, copies: str, spread: bool = False) -> DataFrame:
    """Repeat each row by the positive count in column ``copies``, then drop that column.

    Rows are exploded in chunks, so memory doesn't grow with the count. With ``spread`` the chunks
    are repartitioned first, so that no single task expands a heavily repeated row.
    """
    num_copies = F.col(copies)
    offsets = F.sequence(
        F.lit(0).cast("long"), num_copies - 1, F.lit(COPIES_PER_CHUNK).cast("long")
    )
    chunks = rows.withColumn("_offset", F.explode(offsets))
    if spread:
        chunks = chunks.repartition(
            shuffle_partitions(rows.sparkSession), *chunks.columns
        )
    chunk_size = F.least(num_copies - F.col("_offset"), F.lit(COPIES_PER_CHUNK)).cast(
        "int"
    )
    repeated = chunks.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), chunk_size))
    )
    return repeated.drop(copies, "_offset", "_copy")
