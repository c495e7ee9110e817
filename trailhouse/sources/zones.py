"""Data lake zones: partitioned Parquet with a manifest, storing each source file exactly once."""

from __future__ import annotations

import copy
import datetime as dt
import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailhouse.errors import ConcurrentWriteError
from trailhouse.feeds import Feed, text_schema
from trailhouse.functions.filenames import batch_token
from trailhouse.functions.times import is_in_dates
from trailhouse.operators.cleaning import clean
from trailhouse.operators.joins import filter_matching
from trailhouse.sources.landing import create_file_names_df, parse_lines
from trailhouse.sources.parquet import (
    folder_partition,
    needs_repartition,
    format_partition_value,
    collect_partition_values,
    read_folders,
    use_small_splits,
    write_partitions,
    write_table,
)
from trailhouse.sources.paths import LakePath, StagingFolder
from trailhouse.sources.versioned import Change, Load, VersionedTable

# Row count per source file and event date, with the commits that added and withdrew the file.
MANIFEST_SCHEMA = (
    "source_file string, date date, row_count bigint, added bigint, withdrawn bigint"
)

_CHANGES = "changes"
_REPLACES = "replaces"


class Zone:
    """A partitioned Parquet folder updated through numbered, all-or-nothing commits.

    A native Spark append can fail after writing only some files, and the next run would treat
    the partial load as complete. Rows are therefore staged, committed to the manifest and then
    moved into place. If two runs write concurrently, only the first to commit succeeds. Jobs
    find new data through the manifest, so they never scan the rest of the zone.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed: Feed,
        schema: StructType,
        partition_by: str,
    ) -> None:
        self.spark = spark
        self.feed = feed
        self.folder = LakePath(spark, folder) / feed.name
        self.schema = schema
        self.partition_by = partition_by
        self.manifest = VersionedTable(
            spark, f"{self.folder}/_manifest", MANIFEST_SCHEMA
        )
        self._has_caught_up = False

    @property
    def last_change(self) -> int:
        """The latest commit number seen by this instance, or -1 if there is none."""
        return self.manifest.last(_CHANGES)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing files in the others."""
        if partitions is None:
            paths = [self.folder] if self.folder.exists() else []
        else:
            paths = self.partition_folders(partitions)
        return read_folders(
            self.spark, self.schema, str(self.folder), list(map(str, paths))
        )

    def read_settled(self) -> DataFrame:
        """Read a consistent snapshot of all rows, with no partially applied commit."""
        while True:
            self.catch_up()
            commit_number, df = self.last_change, self.read()
            if self.manifest.refresh().last(_CHANGES) == commit_number:
                return df

    def files(self) -> DataFrame:
        """Return the manifest entries for source files that have not been withdrawn."""
        return self.manifest.read().filter(F.col("withdrawn").isNull())

    def partitions(self) -> list[str]:
        """Return the value of each existing partition folder as a string."""
        return list(map(folder_partition, self._partition_names(self.folder)))

    def partition_folders(self, partitions: Collection) -> list[LakePath]:
        """Return the existing folders for the given partition values."""
        requested = {format_partition_value(value) for value in partitions}
        names = self._partition_names(self.folder) if requested else []
        return [
            self.folder / name for name in names if folder_partition(name) in requested
        ]

    def catch_up(self) -> None:
        """Complete the last commit if it was interrupted. Call this before planning the next one.

        Backfills the manifest if the zone was written without one.
        """
        self._has_caught_up = True
        if staging_name := self.manifest.refresh().note:
            self._finish(self.folder / staging_name)
        elif not self.manifest.exists() and self.partitions():
            self.manifest.append(self.listing(self.read()), self._next_change())

    def is_settled(self) -> bool:
        """Refresh the manifest and return whether the latest commit is fully applied."""
        if staging_name := self.manifest.refresh().note:
            staged_dir = self.folder / staging_name / self.feed.name
            has_pending_files = any(
                (staged_dir / name).names()
                for name in self._partition_names(staged_dir)
            )
            return (
                not has_pending_files
                and not (self.folder / staging_name / _REPLACES).exists()
            )
        return True

    def append(self, df: DataFrame, gather: bool = True) -> None:
        """Append ``df``, failing if another run has committed since this one last caught up.

        With ``gather=False`` there is no shuffle: each task writes one file per partition value.
        """
        if not self._has_caught_up:
            self.catch_up()
        staging = StagingFolder(self.folder)
        staged_df = self.staged(staging).write(df, gather)
        self._commit(
            staging, self.manifest.prepare(self.listing(staged_df), replacing=())
        )

    def withdraw(self, token: str, backup_dir: LakePath) -> bool:
        """Remove a batch if present, moving its original partition folders to ``backup_dir``."""
        return self.withdraw_files(
            batch_token(F.col("source_file")) == token, backup_dir
        )

    def withdraw_files(self, condition: Column, backup_dir: LakePath) -> bool:
        """:meth:`withdraw` the files whose ``source_file`` matches ``condition``."""
        self.catch_up()
        matched_files_df = self._placed(self.files().filter(condition))
        partitions = collect_partition_values(matched_files_df, self.partition_by)
        if partitions:
            staging = StagingFolder(self.folder)
            self.staged(staging).write(self.read(partitions).filter(~condition))
            self.swap(staging, partitions, self.marked_withdrawn(condition), backup_dir)
        return bool(partitions)

    def staged(self, staging: StagingFolder) -> Zone:
        """Return a staging zone with the same layout, for writing and validating a commit."""
        staged_zone = copy.copy(self)
        staged_zone.folder = staging / self.feed.name
        return staged_zone

    def write(self, df: DataFrame, gather: bool = True) -> DataFrame:
        """Write ``df`` to a :meth:`staged` zone and return the rows as stored."""
        write_fn = write_table if gather else write_partitions
        write_fn(self._placed(df), str(self.folder), self.partition_by)
        return self.read()

    def swap(
        self,
        staging: StagingFolder,
        partitions: Collection,
        manifest_df: DataFrame,
        backup_dir: LakePath,
    ) -> None:
        """Replace ``partitions`` with the staged rows, moving the old folders to ``backup_dir``."""
        folders = [folder.name for folder in self.partition_folders(partitions)]
        plan = {"folders": folders, "shelf": (backup_dir / self.feed.name).qualified()}
        (staging / _REPLACES).write_record(json.dumps(plan))
        self._commit(staging, self.manifest.prepare(manifest_df, replacing=None))

    def listing(self, df: DataFrame) -> DataFrame:
        """Build the manifest entries for adding ``df`` in the next commit."""
        return (
            self._dated(df)
            .groupBy("source_file", "date")
            .agg(F.count("*").alias("row_count"))
            .withColumn("added", F.lit(self._next_change().number).cast("long"))
            .withColumn("withdrawn", F.lit(None).cast("long"))
        )

    def marked_withdrawn(self, condition: Column) -> DataFrame:
        """Return the manifest with files matching ``condition`` withdrawn in the next commit."""
        withdrawal_commit = F.when(condition, self._next_change().number)
        return self.manifest.read().withColumn(
            "withdrawn", F.coalesce("withdrawn", withdrawal_commit)
        )

    def inherit_manifest(self, original: Zone) -> None:
        """Carry the manifest and commit numbering of ``original`` over to this new copy of it."""
        self.manifest.replace(
            original.manifest.read(), load=Load(_CHANGES, original.last_change)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the partition column."""
        return df

    def _dated(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the event ``date`` column."""
        return df

    def _next_change(self) -> Load:
        return Load(_CHANGES, self.last_change + 1)

    def _commit(self, staging: StagingFolder, manifest_change: Change) -> None:
        try:
            manifest_change.commit(self._next_change(), staging.name)
        except ConcurrentWriteError:
            staging.discard()
            raise
        self._finish(staging)
        staging.discard()
        self.manifest.compact()

    def _finish(self, staging: LakePath) -> None:
        if not staging.exists():
            return
        if (staging / _REPLACES).exists():
            plan = json.loads((staging / _REPLACES).read_record())
            backup_dir = LakePath(self.spark, plan["shelf"]).create_folder()
            self.folder.move_children(
                set(plan["folders"]) - set(backup_dir.names()), backup_dir
            )
            (staging / _REPLACES).move_to(staging / "replaced")
        staged_dir = staging / self.feed.name
        staged = set(self._partition_names(staged_dir))
        existing = set(self.folder.names())
        staged_dir.move_children(staged - existing, self.folder)
        for partition in staged & existing:
            (staged_dir / partition).move_children(
                (staged_dir / partition).names(), self.folder / partition
            )

    def _partition_names(self, folder: LakePath) -> list[str]:
        return [
            name for name in folder.names() if name.startswith(f"{self.partition_by}=")
        ]


class RawZone(Zone):
    """One feed's raw rows at ``<folder>/<feed>/batch_ts=<token>/``."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed) -> None:
        metadata_columns = ("source_file", "other_fields", "corrupt_record", "batch_ts")
        super().__init__(
            spark,
            folder,
            feed,
            text_schema(*feed.fields, *metadata_columns),
            "batch_ts",
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read all rows, or only those with the given batch tokens."""
        # Tokens are never null, but partition folder names don't distinguish empty from null.
        return (
            super()
            .read(partitions)
            .withColumn("batch_ts", F.coalesce("batch_ts", F.lit("")))
        )

    def read_range(self, start: str, end: str) -> DataFrame:
        """Read batches with tokens from ``start`` to ``end`` inclusive, compared as strings."""
        return self.read(
            [token for token in self.partitions() if start <= token <= end]
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse ``source_file`` and ``line_text`` rows into raw zone records."""
        return parse_lines(lines_df, self.feed)

    def import_rows(self, df: DataFrame) -> None:
        """:meth:`append` rows in any order, shuffling only if needed to avoid many small files."""
        with use_small_splits(df.sparkSession):
            self.append(
                df, gather=needs_repartition(self._placed(df), self.partition_by)
            )

    def unloaded(self, file_names: Collection[str]) -> list[str]:
        """Return the ``file_names`` that have no rows in this zone."""
        self.catch_up()
        if not file_names or not self.manifest.exists():
            return sorted(file_names)
        loaded_df = filter_matching(
            self.files(), create_file_names_df(self.spark, file_names), "source_file"
        )
        return sorted(
            set(file_names) - set(collect_partition_values(loaded_df, "source_file"))
        )

    def deliveries(self, after: int = -1, up_to: int | None = None) -> RawFileSet:
        """Return the files added by commits in ``(after, up_to]`` and not since withdrawn."""
        up_to = self.last_change if up_to is None else up_to
        return RawFileSet(
            self, self.files().filter(F.col("added").between(after + 1, up_to))
        )

    def withdrawals(self, after: int, up_to: int | None = None) -> RawFileSet:
        """Return the files present as of commit ``after`` but withdrawn as of ``up_to``."""
        up_to = self.last_change if up_to is None else up_to
        is_withdrawn = (F.col("added") <= after) & F.col("withdrawn").between(
            after + 1, up_to
        )
        return RawFileSet(self, self.manifest.read().filter(is_withdrawn))

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("batch_ts", batch_token(F.col("source_file")))

    def _dated(self, df: DataFrame) -> DataFrame:
        return clean(self.feed, df)


@dataclass(frozen=True)
class RawFileSet:
    """A subset of a raw zone's source files, represented by their manifest entries."""

    zone: RawZone
    listed: DataFrame

    def dates(self) -> list[dt.date | None]:
        """Return the distinct event dates in these files."""
        return collect_partition_values(self.listed, "date")

    def row_count(self) -> int:
        """Return the total row count of these manifest entries."""
        return self.listed.agg(F.zeroifnull(F.sum("row_count"))).first()[0]

    def on(self, dates: Collection[dt.date | None]) -> RawFileSet:
        """Return the files that have rows for the given dates."""
        return RawFileSet(
            self.zone, self.listed.filter(is_in_dates(F.col("date"), dates))
        )

    def missing_from(self, other: Zone) -> RawFileSet:
        """Return the files that are not in ``other``."""
        return RawFileSet(
            self.zone, self.listed.join(other.files(), "source_file", "left_anti")
        )

    def rows(self) -> DataFrame:
        """Read all raw rows of these files, without listing or scanning other batches."""
        file_names_df = self.listed.select("source_file").distinct()
        tokens = collect_partition_values(
            file_names_df, batch_token(F.col("source_file"))
        )
        batches_df = self.zone.read(tokens)
        return (
            filter_matching(batches_df, file_names_df, "source_file")
            if tokens
            else batches_df
        )


class CuratedZone(Zone):
    """One feed's cleaned rows at ``<folder>/<feed>/date=<event date>/``."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed) -> None:
        super().__init__(
            spark, folder, feed, StructType.fromDDL(feed.clean_schema), "date"
        )

    def load(self, raw_df: DataFrame) -> None:
        """Clean and append the source files in ``raw_df`` that are not loaded yet.

        ``raw_df`` must contain complete files. Late rows are appended as new files in their date
        partition, so existing data is neither read nor rewritten. The load is idempotent.
        """
        self.catch_up()
        if self.manifest.exists():
            incoming_files_df = raw_df.select("source_file").distinct()
            new_files_df = incoming_files_df.join(
                self.files(), "source_file", "left_anti"
            )
            raw_df = filter_matching(raw_df, new_files_df, "source_file")
        if not raw_df.isEmpty():
            self.append(clean(self.feed, raw_df).select(self.schema.names))

    def load_from(self, raw_zone: RawZone) -> None:
        """Compare the two manifests and :meth:`load` the files missing from this zone."""
        self.catch_up()
        raw_zone.catch_up()
        self.load(raw_zone.deliveries().missing_from(self).rows())

    def contents(self) -> DataFrame:
        """Return the row count, distinct visitor count, and first and last event time per date."""
        by_date = self.read().groupBy("date")
        return by_date.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("visitor_id").alias("visitors"),
            F.min(self.feed.time_column).alias("first_time"),
            F.max(self.feed.time_column).alias("last_time"),
        )
