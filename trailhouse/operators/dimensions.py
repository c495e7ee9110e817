"""Visitor, date and location dimensions, and the surrogate key lookups for fact tables."""

from __future__ import annotations

import datetime as dt
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.feeds import Feed
from trailhouse.functions.places import PLACE_COLUMNS
from trailhouse.operators.attribution import VISITOR_DAY_KEYS, get_daily_locations
from trailhouse.operators.joins import null_safe_join, salted_left_join
from trailhouse.operators.keys import assign_keys
from trailhouse.session import cut_lineage

FACT_SLICE_ROWS = 500_000


class FeedSizes(NamedTuple):
    """A feed's row counts: per visitor-day, per date, in total, and for its largest visitor-day."""

    days: DataFrame
    dates: DataFrame
    total: int
    busiest_visitor_day: int


def count_rows_by_key(visits: DataFrame, searches: DataFrame, *keys: str) -> DataFrame:
    """Count ``visit_rows`` and ``search_rows`` for each value of ``keys`` in either feed."""
    combined = visits.select(*keys, F.lit(True).alias("is_visit")).union(
        searches.select(*keys, F.lit(False))
    )
    return combined.groupBy(*keys).agg(
        F.count_if("is_visit").alias("visit_rows"),
        F.count_if(~F.col("is_visit")).alias("search_rows"),
    )


def get_observed_visitors(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Each ``visitor_id`` of either feed; ``inferred`` if only searches have it."""
    return _get_observed_members(visits, searches, "visitor_id")


def get_observed_dates(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Each non-null ``date`` of either feed; ``inferred`` if only searches have it."""
    return _get_observed_members(visits, searches, "date").filter(
        F.col("date").isNotNull()
    )


def build_visitor_dimension(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Map each ``visitor_id`` to a ``visitorkey``, starting at 1. Search-only ids come last."""
    return key_visitors(get_observed_visitors(visits, searches)).drop("inferred")


def build_date_dimension(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Map each ``date`` to a ``datekey``, from 1 in date order. Search-only dates come last."""
    return key_dates(get_observed_dates(visits, searches)).drop("inferred")


def geo_dimension(df: DataFrame) -> DataFrame:
    """Assign a ``geokey`` to each distinct ``country`` and ``region`` pair, including nulls."""
    return assign_keys(df.select(*PLACE_COLUMNS).distinct(), PLACE_COLUMNS, "geokey")


def key_visitors(observed: DataFrame, after: Column | int = 0) -> DataFrame:
    """Assign each observed visitor a ``visitorkey`` greater than ``after``."""
    return assign_keys(
        observed, ["visitor_id"], "visitorkey", after=after, last=F.col("inferred")
    )


def key_dates(observed: DataFrame, after: Column | int = 0) -> DataFrame:
    """Assign each observed date a ``datekey`` greater than ``after``."""
    return assign_keys(
        observed,
        ["date"],
        "datekey",
        after=after,
        last=F.col("inferred"),
        bucket=F.year("date"),
    )


def classify_merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each merged visitor dimension member ``inserted``, ``confirmed`` or ``unchanged``."""
    previous = before.select("visitor_id", F.col("inferred").alias("was_inferred"))
    outcome = (
        F.when(F.col("was_inferred").isNull(), "inserted")
        .when(F.col("was_inferred") & ~F.col("inferred"), "confirmed")
        .otherwise("unchanged")
    )
    joined = after.join(previous, "visitor_id", "left")
    return joined.withColumn("outcome", outcome).drop("was_inferred")


def add_visitor_key(
    df: DataFrame,
    visitor_dim: DataFrame,
    time_column: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Look up ``visitorkey``, salting hot keys by timestamp and source file.

    Crawlers and the shared missing-id placeholder are the typical hot keys. ``sizes`` optionally
    provides the precomputed row ``count`` per visitor.
    """
    lookup = visitor_dim.select("visitor_id", "visitorkey")
    salt_by = F.struct(time_column, "source_file")
    joined = salted_left_join(
        df, lookup, ["visitor_id"], salt_by, sizes, by_split=False
    )
    return joined.select(*df.columns, "visitorkey")


def add_visitor_key_by_date(
    df: DataFrame,
    visitor_dim: DataFrame,
    time_column: str,
    sizes: FeedSizes,
    slice_rows: int = FACT_SLICE_ROWS,
) -> DataFrame:
    """Look up ``visitorkey`` and partition the result so it can be written by date directly.

    Each date is split by visitor into slices of about ``slice_rows`` rows, and each key is
    replicated to the slices that need it. The wide rows are therefore shuffled once for both the
    lookup and the write, and more rows mean more tasks instead of larger ones. A visitor with more
    than a quarter of a slice's rows is salted across several slices.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    skew_threshold = slice_rows / 4
    num_partitions = max(math.ceil(sizes.total / slice_rows), parallelism)

    def add_bucket_count(
        side: DataFrame, name: str, counts: DataFrame, bucket_size: float
    ) -> DataFrame:
        """Add column ``name``: how many ``bucket_size`` buckets each group in ``counts`` needs."""
        if sizes.total <= bucket_size:
            return side.withColumn(name, F.lit(1))
        group_hash = F.xxhash64(
            *(key for key in VISITOR_DAY_KEYS if key in counts.columns)
        )
        large_groups = counts.filter(F.col("count") > bucket_size).groupBy(
            group_hash.alias("_group")
        )
        bucket_counts = large_groups.agg(
            F.ceil(F.max("count") / bucket_size).cast("int").alias(name)
        )
        with_counts = side.join(
            F.broadcast(bucket_counts), group_hash == F.col("_group"), "left"
        )
        return with_counts.drop("_group").fillna({name: 1})

    def salt_and_repartition(side: DataFrame, salt: Column) -> DataFrame:
        if sizes.busiest_visitor_day > skew_threshold:
            salted = add_bucket_count(
                side, "_salts", sizes.days, skew_threshold
            ).withColumn("_salt", salt)
        else:
            salted = side.withColumn("_salt", F.lit(0))
        slice_id = F.pmod(F.hash("visitor_id").cast("long") + F.col("_salt"), "_slices")
        partition_id = (
            F.pmod(F.hash("date") + slice_id, F.lit(num_partitions))
            .cast("int")
            .alias("_task")
        )
        sliced = add_bucket_count(salted, "_slices", sizes.dates, slice_rows)
        return sliced.select(*side.columns, "_salt", partition_id).repartitionById(
            num_partitions, "_task"
        )

    visitor_keys = visitor_dim.select("visitor_id", "visitorkey").hint("merge")
    daily_keys = sizes.days.select(*VISITOR_DAY_KEYS).join(
        visitor_keys, "visitor_id", "left"
    )
    lookup = salt_and_repartition(
        daily_keys, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    lookup = lookup.toDF(*(f"_key_{name}" for name in lookup.columns)).hint(
        "shuffle_hash"
    )
    salted_rows = salt_and_repartition(
        df, F.pmod(F.hash(time_column, "source_file", F.spark_partition_id()), "_salts")
    )
    conditions = [
        F.col(name) == F.col(f"_key_{name}")
        for name in ("_task", "_salt", "visitor_id")
    ]
    joined = salted_rows.join(
        lookup, [*conditions, F.col("date").eqNullSafe(F.col("_key_date"))], "left"
    )
    return joined.select(*df.columns, F.col("_key_visitorkey").alias("visitorkey"))


def add_date_key(df: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Look up ``datekey``, which is null for a null date.

    Years have four digits, so the broadcast dimension can't exceed 3.7 million small rows.
    """
    lookup = F.broadcast(date_dim.select("date", "datekey"))
    return df.join(lookup, "date", "left").select(*df.columns, "datekey")


def add_geo_key(df: DataFrame, geo_dim: DataFrame) -> DataFrame:
    """Look up ``geokey``. Null locations are dimension members too, so every row matches."""
    return null_safe_join(
        df, geo_dim.select(*PLACE_COLUMNS, "geokey"), PLACE_COLUMNS, "left"
    )


def build_fact_table(
    feed: Feed,
    df: DataFrame,
    visitor_dim: DataFrame,
    date_dim: DataFrame,
    sizes: FeedSizes,
    partition_by_date: bool = False,
) -> DataFrame:
    """Add both surrogate keys to a cleaned feed, preserving its row count.

    ``partition_by_date`` also co-locates each date's rows, for a fact table that will be written.
    """
    if partition_by_date:
        return add_date_key(
            add_visitor_key_by_date(df, visitor_dim, feed.time_column, sizes), date_dim
        )
    visitor_counts = sizes.days.groupBy("visitor_id").agg(F.sum("count").alias("count"))
    return add_date_key(
        add_visitor_key(df, visitor_dim, feed.time_column, visitor_counts), date_dim
    )


def build_location_history(visits: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension with a new version per visitor location change.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null
    for the current one. The windows run over a visitor's days, so the date range bounds their size.
    """
    date_window = Window.partitionBy("visitor_id").orderBy("date")
    version_window = Window.partitionBy("visitor_id").orderBy("version")
    location = F.struct(*PLACE_COLUMNS)
    return (
        get_daily_locations(visits)
        .withColumn("moved", ~location.eqNullSafe(F.lag(location).over(date_window)))
        .withColumn("version", F.count_if("moved").over(date_window).cast("int"))
        .groupBy("visitor_id", "version", *PLACE_COLUMNS)
        .agg(F.min("date").alias("valid_from"), F.count("*").alias("visit_days"))
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .select(
            "visitor_id",
            "version",
            *PLACE_COLUMNS,
            "valid_from",
            "valid_to",
            "visit_days",
        )
    )


def get_locations_as_of(history: DataFrame, date: dt.date) -> DataFrame:
    """Return each visitor's :func:`build_location_history` version valid on ``date``, if any."""
    is_expired = F.coalesce(F.col("valid_to") <= date, F.lit(False))
    return history.filter((F.col("valid_from") <= date) & ~is_expired)


def find_search_only_members(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the ids and dates found in searches but not in visits, with their search counts."""

    def find_unmatched(kind: str, key: str) -> DataFrame:
        return (
            count_rows_by_key(visits, searches, key)
            .filter((F.col("visit_rows") == 0) & F.col(key).isNotNull())
            .select(
                F.lit(kind).alias("kind"),
                F.col(key).cast("string").alias("member"),
                "*",
            )
            .drop(key, "visit_rows")
        )

    return find_unmatched("visitor", "visitor_id").union(find_unmatched("date", "date"))


def _get_observed_members(
    visits: DataFrame, searches: DataFrame, key: str
) -> DataFrame:
    members = count_rows_by_key(visits, searches, key)
    return members.select(key, (F.col("visit_rows") == 0).alias("inferred"))
