"""List, move and write files through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from trailhouse.errors import ConcurrentWriteError

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_RECORD = "record"
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


@dataclass(frozen=True)
class ListingEntry:
    """A file or subfolder in a folder listing."""

    name: str
    is_folder: bool
    modified_at: dt.datetime


class LakePath:
    """A file or folder path with an interface similar to :class:`pathlib.Path`."""

    def __init__(
        self, spark: SparkSession, path: str, parent: LakePath | None = None
    ) -> None:
        self.spark = spark
        self._text = str(path).rstrip("/")
        if parent:
            self._hadoop_path = parent._hadoop_path
            self._system = parent._system
        else:
            self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
            self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> LakePath:
        return LakePath(self.spark, f"{self._text}/{name}", parent=self)

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Check whether this path exists."""
        return self._system.exists(self._path)

    def can_be_opened(self) -> bool:
        """Check whether this file can be opened for reading."""
        try:
            self._system_for(self).open(self._path).close()
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def copy_to(self, target: LakePath) -> None:
        """Stream a copy of this file to ``target``, which must not exist yet."""
        source_fs = self._system_for(self)
        conf = self._system.getConf()
        file_util = self._java("org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            source_fs, self._path, target._system, target._path, False, False, conf
        )

    def create_folder(self) -> LakePath:
        """Create this folder if it doesn't exist, and return it."""
        self._system.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children; empty if it doesn't exist."""
        if not (statuses := self._statuses()):
            return []
        # Fetch all paths as one string, "{path,path}", since a JVM call costs more than a listing.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        separator = f",{paths[0].getParent().toString().rstrip('/')}/"
        return sorted(f",{joined_paths[1:-1]}".split(separator)[1:])

    def entries(self) -> list[ListingEntry]:
        """List this folder's direct children; empty if it doesn't exist."""
        return [
            ListingEntry(
                name=status.getPath().getName(),
                is_folder=status.isDirectory(),
                modified_at=_EPOCH
                + dt.timedelta(milliseconds=status.getModificationTime()),
            )
            for status in self._statuses()
        ]

    def move_to(self, target: LakePath) -> None:
        """Rename to ``target``, which must not exist yet, creating parent folders as needed."""
        if target.exists():
            raise FileExistsError(str(target))
        self._system.mkdirs(target._path.getParent())
        self._rename(target)

    def move_children(self, names: Iterable[str], target: LakePath) -> None:
        """Move the named children into ``target``, which must exist and not already contain them."""
        for name in names:
            (self / name)._rename(target / name)

    def replace(self, target: LakePath) -> None:
        """Rename this file to ``target``, overwriting any existing file."""
        if not target.exists():
            self._rename(target)
            return
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_class = self._java("org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(self._path, target._path, options)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small file, which must not exist yet."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_record(self) -> str:
        """Read the text written by :meth:`write_record`."""
        return (self / _RECORD).read_text()

    def write_record(self, text: str) -> None:
        """Atomically write a short text record. Only one concurrent writer succeeds.

        A record is a folder because a local file rename would overwrite another writer's record,
        whereas a conflicting folder rename nests inside the existing folder and can be detected.
        """
        temp_folder = LakePath(self.spark, f"{self._text}.draft-{uuid.uuid4().hex}")
        (temp_folder / _RECORD).write_text(text)
        if (
            not self._system.rename(temp_folder._path, self._path)
            or (self / temp_folder.name).exists()
        ):
            raise ConcurrentWriteError(f"another run wrote {self} first")

    @property
    def _path(self) -> JavaObject:
        return self._hadoop_path(self._text)

    def _java(self, name: str) -> JavaClass:
        return JavaClass(name, self.spark.sparkContext._gateway._gateway_client)

    def _statuses(self) -> Iterable[JavaObject]:
        return self._system.listStatus(self._path) if self.exists() else ()

    def _system_for(self, *paths: LakePath) -> JavaObject:
        """Use the raw file system for local names with a colon, which break Hadoop's checksum paths."""
        if any(":" in path.name for path in paths) and self.qualified().startswith(
            "file:"
        ):
            return self._system.getRawFileSystem()
        return self._system

    def _rename(self, target: LakePath) -> None:
        if not self._system_for(self, target).rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class StagingFolder(LakePath):
    """A uniquely named temporary folder, and the only kind of path that the library deletes."""

    def __init__(self, parent: LakePath) -> None:
        super().__init__(parent.spark, f"{parent}/_staging-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Recursively delete the folder."""
        self._system.delete(self._path, True)
