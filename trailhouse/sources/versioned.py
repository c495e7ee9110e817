"""Mutable, versioned Parquet tables for dimensions, facts, stream state and the stored report."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from itertools import pairwise, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailhouse.errors import ConcurrentWriteError
from trailhouse.sources.ledger import CommitLog
from trailhouse.sources.parquet import (
    COMPRESSION,
    folder_partition,
    format_partition_value,
    read_folders,
    write_partitions,
    write_table,
)
from trailhouse.sources.paths import LakePath

MAX_FOLDERS_PER_PARTITION = 48

# Maps each partition value to its data folders.
PartitionFolders = dict[str, list[str]]


class Load(NamedTuple):
    """Idempotency key for a change. Loads from the same ``source`` must arrive in order."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data folders, the latest load per source, and the commit note."""

    folders: PartitionFolders = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    note: str | None = None


class VersionedTable:
    """A table that writes each change to a new folder and then commits it atomically.

    A commit log entry lists each version's folders and the loads applied so far. Changes become
    visible to readers only when that entry is written. As a result, a failed change leaves the
    previous version readable, a job can read the table it is overwriting, and duplicate loads
    are detected. Previous versions are retained.

    An instance sees the snapshot it first read, plus its own commits, until it is refreshed.
    Committing from a stale snapshot fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_by: str | None = None,
        sort_by: str | None = None,
        compression: str = COMPRESSION,
    ) -> None:
        self.spark = spark
        self.folder = LakePath(spark, folder)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.compression = compression
        self._versions = CommitLog(self.folder / "versions")
        self._seen: TableVersion | None = None

    @property
    def partitions(self) -> list[str]:
        """The non-empty partitions, in a format accepted by any ``partitions`` argument."""
        return list(self._current().folders)

    @property
    def note(self) -> str | None:
        """The note attached to the last commit. Compaction preserves it."""
        return self._current().note

    def refresh(self) -> VersionedTable:
        """Load the latest version and return the table."""
        record = self._versions.read_last()
        self._seen = TableVersion(**json.loads(record)) if record else TableVersion()
        return self

    def exists(self) -> bool:
        """Check whether the table has any data folders."""
        return bool(self._current().folders)

    def has(self, load: Load | None) -> bool:
        """Check whether ``load`` has been committed."""
        return load is not None and load.number <= self.last(load.source)

    def last(self, source: str) -> int:
        """Return the last committed load number for ``source``, or -1 if there is none."""
        return self._current().loads.get(source, -1)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later commits don't affect it."""
        return self._scan(self._current().folders, partitions)

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        """Append ``df``, unless ``load`` has already been committed."""
        self.replace(df, partitions=(), load=load)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection | None = None,
        load: Load | None = None,
    ) -> None:
        """:meth:`prepare` and commit a change, unless ``load`` has already been committed."""
        if not self.has(load):
            self.prepare(df, partitions).commit(load)

    def prepare(
        self, df: DataFrame, replacing: Collection | None, gather: bool = True
    ) -> Change:
        """Stage a change so that it can be validated before it becomes visible to readers.

        The change truncates the partitions in ``replacing`` (all of them if None) and adds ``df``.
        If ``gather`` is false, there is no shuffle: each task writes a file per partition it holds.
        """
        base = self._current()
        target = f"write=v{self._versions.number + 1}-{uuid.uuid4().hex}"
        path = self.folder / "data" / target
        df = df.select(self.schema.names)
        if gather:
            write_table(
                df, str(path), self.partition_by, self.sort_by, self.compression
            )
        else:
            write_partitions(df, str(path), self.partition_by, self.compression)
        if self.partition_by:
            names = [name for name in path.names() if "=" in name]
            written = {folder_partition(name): [f"{target}/{name}"] for name in names}
        else:
            written = {"": [target]}
        replaced = _filter_partitions(base.folders, replacing)
        folders = {
            part: paths for part, paths in base.folders.items() if part not in replaced
        }
        for part, new_paths in written.items():
            folders[part] = folders.get(part, []) + new_paths
        return Change(self, base, written, folders)

    def compact(self, max_folders: int = MAX_FOLDERS_PER_PARTITION) -> None:
        """Compact the recent folders of each partition that has more than ``max_folders`` folders."""
        current = self._current().folders
        to_compact = {
            part: _select_folders_to_compact(paths)
            for part, paths in current.items()
            if len(paths) > max_folders
        }
        if to_compact:
            change = self.prepare(self._scan(to_compact), replacing=())
            for part, compacted in to_compact.items():
                change.folders[part] = [
                    name for name in change.folders[part] if name not in compacted
                ]
            change.commit(note=self.note)

    def data_folders(self) -> list[str]:
        """Return the current version's folders. Any other folder under ``data/`` may be purged."""
        return self._paths(self._current().folders)

    def _current(self) -> TableVersion:
        return self._seen or self.refresh()._seen

    def _publish(self, version: TableVersion, base: TableVersion) -> None:
        if base != self._current():
            raise ConcurrentWriteError(
                f"{self.folder} has changed since this change was prepared"
            )
        self._versions.add(json.dumps(asdict(version)))
        self._seen = version

    def _paths(self, folders: PartitionFolders) -> list[str]:
        return [
            f"{self.folder}/data/{path}" for paths in folders.values() for path in paths
        ]

    def _scan(
        self, folders: PartitionFolders, partitions: Collection | None = None
    ) -> DataFrame:
        paths = self._paths(_filter_partitions(folders, partitions))
        return read_folders(self.spark, self.schema, f"{self.folder}/data", paths)


class AggregatingTable(VersionedTable):
    """A table of partial aggregates, which ``combine`` reduces to one row per key in any order.

    An upsert appends only the new rows' aggregates, regardless of table size. They are merged
    with the stored aggregates on read, and compaction persists the merged result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        partition_by: str | None = None,
    ) -> None:
        super().__init__(spark, folder, schema, partition_by)
        self.combine = combine

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        """Upsert ``df``, unless ``load`` has already been committed."""
        super().append(self.combine(df), load)
        self.compact()

    def _scan(
        self, folders: PartitionFolders, partitions: Collection | None = None
    ) -> DataFrame:
        return self.combine(super()._scan(folders, partitions))


@dataclass(frozen=True)
class Change:
    """A staged write to a :class:`VersionedTable`, invisible to readers until it is committed."""

    table: VersionedTable
    base: TableVersion
    written: PartitionFolders
    folders: PartitionFolders

    @property
    def partitions(self) -> list[str]:
        """The partitions written to, in a format accepted by any ``partitions`` argument."""
        return list(self.written)

    def added(self) -> DataFrame:
        """Read the rows written by this change."""
        return self.table._scan(self.written)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table as it will be after the commit."""
        return self.table._scan(self.folders, partitions)

    def commit(self, load: Load | None = None, note: str | None = None) -> None:
        """Commit the change. This fails if the table was modified after the change was prepared."""
        loads = self.base.loads | ({load.source: load.number} if load else {})
        self.table._publish(TableVersion(self.folders, loads, note), self.base)


def _select_folders_to_compact(paths: list[str]) -> list[str]:
    """Return all but the leading folders that each span more versions than all later ones combined.

    Skipping those folders means that each row is rewritten only a logarithmic number of times.
    """
    versions = [0, *(int(re.match(r"write=v(\d+)", path)[1]) for path in paths)]
    is_large = (
        current - previous > versions[-1] - current
        for previous, current in pairwise(versions[:-2])
    )
    return paths[sum(takewhile(bool, is_large)) :]


def _filter_partitions(
    folders: PartitionFolders, partitions: Collection | None
) -> PartitionFolders:
    if partitions is None:
        return folders
    partition_values = {format_partition_value(value) for value in partitions}
    return {part: paths for part, paths in folders.items() if part in partition_values}
