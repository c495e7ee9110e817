"""Raw zone recovery from archived source files."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.feeds import Feed, for_each_feed, union_feeds
from trailhouse.functions.filenames import batch_token
from trailhouse.operators.joins import filter_matching
from trailhouse.plans.lake import Lake
from trailhouse.session import cut_lineage
from trailhouse.sources.landing import LandingFolder, create_file_names_df
from trailhouse.sources.parquet import collect_partition_values
from trailhouse.sources.paths import LakePath, StagingFolder
from trailhouse.sources.zones import RawZone

log = logging.getLogger(__name__)


def restore_from_archive(lake: Lake, archive_path: str) -> DataFrame:
    """Reconcile the raw zone against the archive and reload the files that differ.

    Returns one row per feed and file with its ``outcome`` (``intact``, ``restored`` or
    ``no_backup``), ``rows_before``, ``rows_after`` and post-restore ``null_ids`` count. A file that
    was ever withdrawn has no backup, since its first archived copy is the faulty one.

    The archive is never modified, and only batches with restored files are rewritten. The daily
    job and the live tables see a restored file as withdrawn and redelivered. Corruption may have
    propagated to the curated zone, so it is reloaded too; if that step is interrupted, the next
    curated load completes it.
    """

    def restore_feed(feed: Feed) -> DataFrame:
        zone = lake.raw[feed]
        archive = LandingFolder(lake.spark, archive_path, feed)
        zone.catch_up()
        outcomes_df = cut_lineage(_compare_with_archive(zone, archive))
        corrupt_files_df = outcomes_df.filter(F.col("outcome") == "restored")
        # Remove curated copies first: the corruption can't be detected once the raw rows are fixed.
        was_curated = lake.curated[feed].withdraw_files(
            _is_in_files(corrupt_files_df), lake.new_shelf()
        )
        _reload_files(zone, archive, corrupt_files_df, lake.new_shelf())
        if was_curated:
            lake.curated[feed].load_from(zone)
        return outcomes_df

    return union_feeds(for_each_feed(lake.spark, restore_feed))


def _compare_with_archive(zone: RawZone, archive: LandingFolder) -> DataFrame:
    file_names = sorted(set(archive.waiting()) - set(_get_withdrawn_files(zone)))
    empty_stats = F.struct(
        *(F.lit(0).alias(name) for name in ("rows", "null_ids", "checksum"))
    )
    archived_stats = F.coalesce("archived", empty_stats)
    stored_stats = F.coalesce("stored", empty_stats)
    has_backup = F.col("has_backup").isNotNull()
    outcome = F.when(~has_backup, "no_backup").when(
        archived_stats == stored_stats, "intact"
    )
    final_stats = F.when(has_backup, archived_stats).otherwise(stored_stats)
    return (
        create_file_names_df(zone.spark, file_names)
        .withColumn("has_backup", F.lit(True))
        .join(
            _compute_file_checksums(
                zone, zone.parse(archive.lines(file_names)), "archived"
            ),
            "source_file",
            "left",
        )
        .join(
            _compute_file_checksums(zone, zone.read(), "stored"), "source_file", "full"
        )
        .select(
            "source_file",
            outcome.otherwise("restored").alias("outcome"),
            stored_stats["rows"].alias("rows_before"),
            final_stats["rows"].alias("rows_after"),
            final_stats["null_ids"].alias("null_ids"),
        )
    )


def _compute_file_checksums(zone: RawZone, df: DataFrame, output_col: str) -> DataFrame:
    """Compute counts and a sum of row hashes per file, to compare files without shuffling rows."""
    row_hash = F.xxhash64(F.to_json(F.array(*zone.feed.fields, "corrupt_record")))
    stats = F.struct(
        F.count("*").alias("rows"),
        F.count_if(F.col("visitor_id").isNull()).alias("null_ids"),
        F.sum(row_hash.cast("decimal(28)")).alias("checksum"),
    )
    return df.groupBy("source_file").agg(stats.alias(output_col))


def _get_withdrawn_files(zone: RawZone) -> list[str]:
    """Return withdrawn files, excluding those re-added in the same change (as in a restore)."""
    manifest_df = zone.manifest.read()
    withdrawn_df = manifest_df.select("source_file", "withdrawn").dropna()
    added_df = manifest_df.select("source_file", "added")
    return collect_partition_values(withdrawn_df.subtract(added_df), "source_file")


def _is_in_files(files_df: DataFrame) -> Column:
    return F.col("source_file").isin(files_df.select("source_file"))


def _reload_files(
    zone: RawZone,
    archive: LandingFolder,
    corrupt_files_df: DataFrame,
    backup_path: LakePath,
) -> None:
    file_names = collect_partition_values(corrupt_files_df, "source_file")
    log.info("%s: restoring %d files", zone.feed.name, len(file_names))
    if not file_names:
        return
    tokens = collect_partition_values(
        corrupt_files_df, batch_token(F.col("source_file"))
    )
    intact_df = (
        zone.read(tokens)
        .join(corrupt_files_df, "source_file", "left_anti")
        .drop("batch_ts")
    )
    staging = StagingFolder(zone.folder)
    written_df = zone.staged(staging).write(
        intact_df.unionByName(zone.parse(archive.lines(file_names)))
    )
    manifest_df = zone.marked_withdrawn(_is_in_files(corrupt_files_df))
    restored_entries_df = zone.listing(
        filter_matching(written_df, corrupt_files_df, "source_file")
    )
    zone.swap(
        staging, tokens, manifest_df.unionByName(restored_entries_df), backup_path
    )
