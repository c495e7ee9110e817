"""Audits of the arrival, load status and contents of files and batches.

A ``listing`` has ``file_name``, ``folder`` and ``modified_at``, as returned by
:func:`trailhouse.sources.landing.list_feed_files`. Raw rows are first aggregated to one row per
file, so task size never depends on file size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.feeds import FEEDS, FeedFrames, union_feeds
from trailhouse.functions.filenames import batch_date, batch_token, file_stem
from trailhouse.functions.json_lines import field_types, strip_values
from trailhouse.sources.landing import is_delivery

_ARCHIVE_PREFIX = "archive/"


def list_loaded_files(raw_feeds: FeedFrames) -> DataFrame:
    """List the files with rows in the raw zone, with file name metadata and ``row_count``."""
    source_file = F.col("source_file")
    return (
        union_feeds(raw_feeds)
        .groupBy("feed", "source_file")
        .agg(
            batch_token(source_file).alias("batch_ts"),
            batch_date(source_file).alias("batch_date"),
            file_stem(source_file).alias("stem"),
            F.count("*").alias("row_count"),
        )
    )


def summarise_files(raw_zone: FeedFrames) -> DataFrame:
    """Return the batch, row count and null visitor id count of each file in a stored raw zone."""
    null_id_count = F.count_if(F.col("visitor_id").isNull())
    return (
        union_feeds(raw_zone)
        .groupBy("feed", "source_file", "batch_ts")
        .agg(F.count("*").alias("row_count"), null_id_count.alias("null_ids"))
    )


def summarise_batches(raw_zone: FeedFrames) -> DataFrame:
    """Count files, rows, corrupt records and distinct raw ids per batch in a stored raw zone."""
    return (
        union_feeds(raw_zone)
        .groupBy("feed", "batch_ts")
        .agg(
            F.count_distinct("source_file").alias("files"),
            F.count("*").alias("row_count"),
            F.count_if(F.col("corrupt_record").isNotNull()).alias("corrupt_rows"),
            F.count_distinct("visitor_id").alias("raw_ids"),
        )
    )


def with_stored_counts(files: DataFrame, raw_zone: FeedFrames) -> DataFrame:
    """Add stored row, corrupt record and distinct id counts by ``feed`` and ``source_file``."""
    count_exprs = {
        "row_count": F.count("*"),
        "corrupt_rows": F.count("corrupt_record"),
        "raw_ids": F.count_distinct("visitor_id"),
    }
    grouped_by_file = union_feeds(raw_zone).groupBy("feed", "source_file")
    stored_counts = grouped_by_file.agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return files.join(stored_counts, ["feed", "source_file"], "left").fillna(
        0, list(count_exprs)
    )


def find_new_files(listing: DataFrame, raw_feeds: FeedFrames) -> DataFrame:
    """Return pending files whose feed has no loaded rows for the same batch token and stem."""
    file_name = F.col("file_name")
    pending_files = listing.filter(is_delivery()).select(
        F.col("folder").alias("feed"),
        file_name,
        batch_token(file_name).alias("batch_ts"),
        file_stem(file_name).alias("stem"),
    )
    new_files = pending_files.join(
        list_loaded_files(raw_feeds), ["feed", "batch_ts", "stem"], "left_anti"
    )
    return new_files.select(pending_files.columns)


def reconcile_archive(listing: DataFrame, raw_feeds: FeedFrames) -> DataFrame:
    """Return the status of each file that is archived or has raw rows.

    ``archived`` files can be purged and ``purged`` files already have been. ``left_in_landing``
    means a run stopped before archiving, and ``no_rows`` means the file produced no rows.
    """
    folder = F.col("folder")
    folders = [prefix + feed.name for prefix in ("", _ARCHIVE_PREFIX) for feed in FEEDS]
    listed_files = listing.filter(folder.isin(folders)).select(
        F.substring_index(folder, "/", -1).alias("feed"),
        "file_name",
        folder.startswith(_ARCHIVE_PREFIX).alias("in_archive"),
    )
    loaded_files = list_loaded_files(raw_feeds).select(
        "feed", F.col("source_file").alias("file_name"), "row_count"
    )
    files = (
        listed_files.unionByName(loaded_files, allowMissingColumns=True)
        .groupBy("feed", "file_name")
        .agg(
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("raw_rows"),
            (F.count_if(~F.col("in_archive")) > 0).alias("in_landing"),
            (F.count_if("in_archive") > 0).alias("archived"),
        )
    )
    status = (
        F.when(F.col("raw_rows") == 0, "no_rows")
        .when(F.col("archived"), "archived")
        .when(F.col("in_landing"), "left_in_landing")
        .otherwise("purged")
    )
    processed_files = files.filter(F.col("archived") | (F.col("raw_rows") > 0))
    return processed_files.withColumn("status", status).drop("archived")


def find_missing_batches(raw_feeds: FeedFrames) -> DataFrame:
    """Find date ranges with no batch between each feed's first and last batch date."""
    batch_dates = list_loaded_files(raw_feeds).select("feed", "batch_date").distinct()
    next_batch_date = F.lead("batch_date").over(
        Window.partitionBy("feed").orderBy("batch_date")
    )
    return batch_dates.select(
        "feed",
        F.date_add("batch_date", 1).alias("gap_start"),
        F.date_sub(next_batch_date, 1).alias("gap_end"),
        (F.datediff(next_batch_date, "batch_date") - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def profile_loads(raw_feeds: FeedFrames) -> DataFrame:
    """Return each feed's row, file, batch and input partition counts, and its batch size skew."""
    return union_feeds({feed: _profile_feed(df) for feed, df in raw_feeds.items()})


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """List each top-level field and JSON type found in the pending files.

    ``lines`` has ``folder``, ``file_name`` and ``line_text``. A field is ``conflicting`` if it has
    multiple non-null types within its feed, and ``declared`` if it is in the feed's schema.
    """
    feed_col = F.col("feed")
    field_col = F.col("field")
    declared_conditions = [
        (feed_col == feed.name) & field_col.isin(*feed.fields) for feed in FEEDS
    ]
    type_count = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("feed", "field")
    )
    shape = strip_values(F.col("line_text")).alias("shape")
    return (
        lines.filter(is_delivery())
        .groupBy(F.col("folder").alias("feed"), "file_name", shape)
        .count()
        .select("feed", "file_name", "count", F.inline(field_types(F.col("shape"))))
        .groupBy("feed", "field", "json_type")
        .agg(
            F.sum("count").alias("line_count"),
            F.count_distinct("file_name").alias("files"),
        )
        .withColumns(
            {
                "declared": F.greatest(*declared_conditions),
                "conflicting": type_count > 1,
            }
        )
    )


def _profile_feed(df: DataFrame) -> DataFrame:
    batch_stats = (
        df.select("source_file", (F.spark_partition_id() + 1).alias("split"))
        .groupBy("source_file")
        .agg(F.count("*").alias("rows"), F.max("split").alias("split"))
        .groupBy(batch_token(F.col("source_file")))
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("files"),
            F.max("split").alias("split"),
        )
    )
    return batch_stats.agg(
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.zeroifnull(F.sum("files")).alias("files"),
        F.count("*").alias("batches"),
        F.zeroifnull(F.max("rows")).alias("largest_batch_rows"),
        (F.max("rows") / F.avg("rows")).alias("batch_skew"),
        F.zeroifnull(F.max("split")).cast("long").alias("partitions"),
    )
