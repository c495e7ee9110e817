"""Quarantine for invalid rows that must be corrected upstream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhouse.feeds import Feed
from trailhouse.operators.cleaning import clean
from trailhouse.quality.checks import require_row_count
from trailhouse.quality.values import rejection_reason
from trailhouse.session import run_concurrently
from trailhouse.sources.parquet import store_table


def quarantine(
    feed: Feed, raw_df: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Split a raw feed into two new tables under ``output_path`` and return the stored tables.

    ``accepted/<feed>`` holds the cleaned valid rows. ``rejected/<feed>`` holds the invalid rows
    unmodified, with a rejection ``reason``. Fails unless their total row count matches ``raw_df``.
    """
    reason = rejection_reason(feed)
    valid_df = clean(feed, raw_df.filter(reason.isNull()))
    invalid_df = raw_df.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    accepted_df, rejected_df, raw_count = run_concurrently(
        raw_df.sparkSession,
        [
            lambda: store_table(valid_df, f"{output_path}/accepted/{feed.name}"),
            lambda: store_table(invalid_df, f"{output_path}/rejected/{feed.name}"),
            raw_df.count,
        ],
    )
    require_row_count(
        f"the split of {feed.name}",
        accepted_df.count() + rejected_df.count(),
        raw_count,
    )
    return accepted_df, rejected_df
