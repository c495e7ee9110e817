"""Assign dense, deterministic surrogate keys in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BUCKETS = 1024


def assign_keys(
    members: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
    *,
    after: Column | int = 0,
    last: Column | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Assign distinct ``members`` consecutive keys from ``after + 1`` in column ``surrogate_key``.

    Members are ranked within buckets in parallel, then offset by the size of all earlier buckets.
    The keys depend only on the set of members, never on partitioning, so a task recomputed after
    an executor is lost produces the same keys.

    Members for which ``last`` is true come after all others. ``bucket`` defaults to a hash, which
    distributes any data evenly; a custom expression must also have a small, fixed range, since
    the table of bucket sizes is summed in one task and broadcast.
    """
    if bucket is None:
        bucket = F.pmod(F.xxhash64(*natural_key), F.lit(KEY_BUCKETS))
    sorts_last = F.lit(False) if last is None else last
    bucketed = members.withColumn(
        "_slot", F.struct(sorts_last.alias("tier"), bucket.alias("bucket"))
    )
    rank = F.row_number().over(Window.partitionBy("_slot").orderBy(*natural_key))
    return (
        bucketed.withColumn("_rank", rank)
        .join(F.broadcast(_compute_slot_offsets(bucketed)), "_slot")
        .select(
            *members.columns,
            (F.col("_start") + F.col("_rank") + after).alias(surrogate_key),
        )
    )


def max_key_subquery(dimension: DataFrame, surrogate_key: str) -> Column:
    """Return the largest key in use, at least 0, as a lazily evaluated scalar subquery."""
    return dimension.agg(F.greatest(F.max(surrogate_key), F.lit(0))).scalar()


def _compute_slot_offsets(bucketed: DataFrame) -> DataFrame:
    """Return the offset of each ``_slot``: the number of members in all preceding slots."""
    sizes = F.sort_array(F.collect_list(F.struct("_slot", "count"))).alias("sizes")
    running_totals = F.aggregate(
        "sizes",
        F.array(F.lit(0).cast("long")),
        lambda acc, slot: F.array_append(acc, F.element_at(acc, -1) + slot["count"]),
    )
    offsets = F.arrays_zip(
        F.col("sizes._slot").alias("_slot"), running_totals.alias("_start")
    )
    return bucketed.groupBy("_slot").count().agg(sizes).select(F.inline(offsets))
