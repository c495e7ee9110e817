"""Small-file compaction for the raw zone."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhouse.errors import IntegrityError
from trailhouse.functions.filenames import batch_token
from trailhouse.operators.joins import MAX_BROADCAST_KEYS
from trailhouse.session import cut_lineage, run_concurrently, shuffle_partitions
from trailhouse.sources.parquet import (
    COMPRESSION,
    MIN_FILE_ROWS,
    folder_partition,
    write_partitions,
)
from trailhouse.sources.paths import LakePath, StagingFolder
from trailhouse.sources.zones import RawZone

MIN_ROWS_PER_FILE = 100_000
MAX_ROWS_PER_FILE = 5_000_000


def compact(
    rows: DataFrame,
    target: RawZone,
    rows_per_file: int | None = None,
    source: RawZone | None = None,
) -> DataFrame:
    """Compact one feed's raw ``rows`` into the new zone ``target`` and return its batch sizes.

    A batch's output file count scales with its row count, capped at its source file count. Each
    file is written by its own task, and the source is not modified. Raises ``IntegrityError`` if
    a batch's row count changes.

    If ``rows`` were read from the zone ``source``, batches large enough to justify a separate job
    are coalesced directly from their partitions. Only the remaining batches are shuffled.
    """
    if rows_per_file is None:
        rows_per_partition = rows.count() // shuffle_partitions(rows.sparkSession)
        rows_per_file = min(
            max(rows_per_partition, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE
        )
    token = batch_token(F.col("source_file"))
    in_correct_partition = F.bool_and(
        F.col("batch_ts") == token if source else F.lit(False)
    )
    num_files = F.least(
        F.ceil(F.count("*") / rows_per_file), F.count_distinct("source_file")
    )
    plan_df = cut_lineage(
        rows.groupBy(token.alias("token"))
        .agg(
            F.count("*").alias("expected"),
            num_files.alias("files"),
            in_correct_partition.alias("is_filed"),
        )
        .withColumnRenamed("token", "batch_ts")
    )
    batches_to_coalesce = _get_compactable_batches(plan_df) if source else {}
    remaining_df = (
        rows.filter(~F.col("batch_ts").isin(list(batches_to_coalesce)))
        if batches_to_coalesce
        else rows
    )
    batched_df = remaining_df.withColumn("batch_ts", token)
    multi_file_plan_df = plan_df.filter(F.col("files") > 1)
    if multi_file_plan_df.count() <= MAX_BROADCAST_KEYS:
        multi_file_plan_df = F.broadcast(multi_file_plan_df)
    salt = F.hash(target.feed.time_column, F.spark_partition_id())
    salted_df = batched_df.withColumn("spread", salt).join(
        multi_file_plan_df, "batch_ts", "left"
    )
    repartitioned_df = salted_df.repartition("batch_ts", F.pmod("spread", "files"))
    write_partitions(
        repartitioned_df.select(batched_df.columns), str(target.folder), "batch_ts"
    )
    if batches_to_coalesce:
        paths = [
            target.folder / folder.name
            for folder in source.partition_folders(batches_to_coalesce)
        ]
        run_concurrently(
            rows.sparkSession,
            [
                partial(_compact_batch, rows, batches_to_coalesce, path)
                for path in paths
            ],
        )
    sizes_df = cut_lineage(get_batch_sizes(target))
    comparison_df = plan_df.join(sizes_df, "batch_ts", "full")
    mismatch = comparison_df.filter(
        ~F.col("expected").eqNullSafe(F.col("row_count"))
    ).first()
    if mismatch:
        raise IntegrityError(
            f"batch {mismatch.batch_ts} has {mismatch.row_count} rows instead of {mismatch.expected}"
        )
    return sizes_df


def compact_in_place(zone: RawZone, shelf: LakePath) -> DataFrame:
    """Replace the zone's files with the output of :func:`compact`, moving the originals to ``shelf``.

    The manifest is unchanged, so downstream jobs don't treat compacted files as new deliveries.
    """
    raw_df = zone.read_settled()
    staging = StagingFolder(zone.folder)
    sizes_df = compact(raw_df, zone.staged(staging), source=zone)
    zone.swap(staging, zone.partitions(), zone.manifest.read(), shelf)
    return sizes_df


def compact_copy(zone: RawZone, target: RawZone) -> DataFrame:
    """Write a compacted copy of the zone, with its manifest, as a drop-in replacement."""
    sizes_df = compact(zone.read_settled(), target, source=zone)
    target.inherit_manifest(zone)
    return sizes_df


def get_batch_sizes(zone: RawZone) -> DataFrame:
    """Return each batch's row count, source file count, data file count and size in bytes."""
    file_stats_df = (
        zone.read()
        .groupBy(
            "batch_ts", "source_file", "_metadata.file_path", "_metadata.file_size"
        )
        .count()
    )
    source_stats_df = file_stats_df.groupBy("batch_ts").agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("source_file").alias("source_files"),
    )
    storage_stats_df = (
        file_stats_df.select("batch_ts", "file_path", "file_size")
        .distinct()
        .groupBy("batch_ts")
        .agg(F.count("*").alias("data_files"), F.sum("file_size").alias("stored_bytes"))
    )
    return source_stats_df.join(storage_stats_df, "batch_ts")


def _get_compactable_batches(plan_df: DataFrame) -> dict[str, int]:
    """Return planned file counts for large batches, or ``{}`` if any row is in the wrong partition."""
    if not plan_df.filter(~F.col("is_filed")).isEmpty():
        return {}
    large_batches_df = plan_df.filter(F.col("expected") >= MIN_FILE_ROWS)
    return dict(large_batches_df.select("batch_ts", "files").collect())


def _compact_batch(rows: DataFrame, files: dict[str, int], folder: LakePath) -> None:
    """Coalesce and write the batch for the partition ``folder``, without scanning other batches."""
    token = folder_partition(folder.name)
    batch_df = (
        rows.filter(F.col("batch_ts") == token).drop("batch_ts").coalesce(files[token])
    )
    writer = batch_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(str(folder), compression=COMPRESSION)
