"""Checks that raise :class:`~trailhouse.errors.IntegrityError` before invalid data is published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhouse.errors import IntegrityError
from trailhouse.feeds import FeedFrames, union_feeds
from trailhouse.session import cut_lineage

VALUES_PER_TASK = 500_000


def require_row_count(label: str, actual: int, expected: int) -> None:
    """Fail unless the actual row count equals the expected count."""
    if actual != expected:
        raise IntegrityError(f"{label} has {actual} rows instead of {expected}")


def require_complete_fact(label: str, fact_df: DataFrame, expected_count: int) -> None:
    """Fail unless a fact table has the expected row count and a key for every visitor and date."""
    is_missing_key = F.isnull("visitorkey") | (F.isnull("datekey") != F.isnull("date"))
    row_count, missing_key_count = fact_df.agg(
        F.count("*"), F.count_if(is_missing_key)
    ).first()
    require_row_count(label, row_count, expected_count)
    if missing_key_count:
        raise IntegrityError(
            f"{label} has {missing_key_count} rows that the dimensions don't know"
        )


def require_unique(label: str, df: DataFrame, *columns: str) -> None:
    """Fail if any of ``columns``, checked independently, contains duplicate values.

    Map-side aggregation can't reduce distinct values and would hold a whole input split in
    memory, so the values are repartitioned first, with the partition count scaled to their number.
    """
    column_structs = [
        F.struct(F.lit(name).alias("column"), F.col(name).cast("string").alias("value"))
        for name in columns
    ]
    num_partitions = df.count() * len(columns) // VALUES_PER_TASK + 1
    unpivoted_df = df.select(F.inline(F.array(*column_structs))).repartition(
        num_partitions, "column", "value"
    )
    counts = unpivoted_df.groupBy("column", "value").count()
    (duplicate,) = (
        counts.filter(F.col("count") > 1)
        .agg(F.min(F.struct("column", "value")))
        .first()
    )
    if duplicate:
        raise IntegrityError(
            f"{label} repeats {duplicate['column']} {duplicate['value']!r}"
        )


def reconcile_counts(raw_feeds: FeedFrames, facts: FeedFrames) -> DataFrame:
    """Compare raw and fact row counts per feed, and count missing surrogate keys."""
    counts_by_feed = {
        feed: raw_feeds[feed]
        .agg(F.count("*").alias("raw_rows"))
        .unionByName(
            fact_df.agg(
                F.count("*").alias("fact_rows"),
                F.count_if(F.col("visitorkey").isNull()).alias("missing_visitorkey"),
                F.count_if(F.col("datekey").isNull()).alias("missing_datekey"),
            ),
            allowMissingColumns=True,
        )
        for feed, fact_df in facts.items()
    }
    all_counts = union_feeds(counts_by_feed)
    return (
        all_counts.groupBy("feed")
        .agg(*(F.sum(name).alias(name) for name in all_counts.columns[1:]))
        .withColumn("ok", F.col("raw_rows") == F.col("fact_rows"))
    )


def require_reconciled(raw_feeds: FeedFrames, facts: FeedFrames) -> DataFrame:
    """Evaluate :func:`reconcile_counts` eagerly and fail on a row count mismatch."""
    counts = cut_lineage(reconcile_counts(raw_feeds, facts))
    for row in counts.collect():
        require_row_count(f"the {row.feed} fact", row.fact_rows, row.raw_rows)
    return counts
