"""Read JSON Lines files that the website delivers to ``<landing>/<feed>/``."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.feeds import FEEDS, Feed, for_each_feed, union_feeds, text_schema
from trailhouse.functions.filenames import (
    FEED_FILE_MARKER,
    batch_token,
    scanned_file_name,
)
from trailhouse.functions.json_lines import (
    is_blank,
    parse_preserving_numbers,
    other_fields,
    parse_object,
)
from trailhouse.session import run_concurrently, new_work_folder
from trailhouse.sources.parquet import create_empty_df
from trailhouse.sources.paths import LakePath, escape_glob

log = logging.getLogger(__name__)

# By default a file stream ignores files a week older than the newest one it has seen, and processes
# the entire backlog in one micro-batch.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": 256 * 2**30}

# Spark's readers skip or fail on files whose names match this pattern.
_UNREADABLE_NAME_PATTERN = r"^[._]|:|\._COPYING_$"
_SCHEME_AND_HOST_PATTERN = r"^[^/]*(//[^/]*)?"

_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "folder": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def is_delivery() -> Column:
    """Check whether ``folder`` and ``file_name`` identify a feed file directly in a landing folder."""
    in_landing = F.col("folder").isin([feed.name for feed in FEEDS])
    return in_landing & F.col("file_name").contains(FEED_FILE_MARKER)


def create_file_names_df(spark: SparkSession, file_names: Collection[str]) -> DataFrame:
    """Create a DataFrame of file names with a single ``source_file`` column."""
    return spark.createDataFrame(
        pa.table({"source_file": pa.array(list(file_names), pa.string())})
    )


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Replace ``line_text`` with the feed's fields, parsed as raw strings.

    Undeclared fields are kept as one JSON object in ``other_fields``. Blank lines are dropped. A
    malformed line produces null fields and keeps its text in ``corrupt_record``.
    """
    line = F.col("line_text")
    parsed_df = lines_df.filter(~is_blank(line)).withColumns(
        {
            "parsed": parse_object(line, feed.fields),
            "exact": parse_preserving_numbers(line, feed.fields),
        }
    )

    def extract_field(field: str) -> Column:
        text = F.col("parsed")[field]
        exact = F.col("exact")[field]
        is_nested = text.startswith("{") | text.startswith("[")
        return F.coalesce(F.when(~is_nested, exact), text).alias(field)

    return parsed_df.select(
        *map(extract_field, feed.fields),
        *(name for name in lines_df.columns if name != "line_text"),
        F.when(F.col("parsed").isNotNull(), other_fields(line, feed.fields)).alias(
            "other_fields"
        ),
        F.when(F.col("parsed").isNull(), line).alias("corrupt_record"),
    )


class LandingFolder:
    """The landing folder for one feed. Subfolders and non-feed files are ignored."""

    def __init__(self, spark: SparkSession, landing: str, feed: Feed) -> None:
        self.spark = spark
        self.feed = feed
        self.folder = LakePath(spark, landing) / feed.name

    def waiting(self) -> list[str]:
        """Return the sorted names of the pending feed files.

        A file whose name the file system can't handle is logged as an error and left in place.
        """
        files = [entry.name for entry in self.folder.entries() if not entry.is_folder]
        names = {name for name in files if FEED_FILE_MARKER in name}
        for name in sorted(filter(_needs_escaping, names)):
            if not (self.folder / name).can_be_opened():
                log.error(
                    "%s can't be opened and is not loaded; rename it",
                    self.folder / name,
                )
                names.remove(name)
        return sorted(names)

    def lines(self, file_names: Sequence[str]) -> DataFrame:
        """Read the given files as ``source_file`` and ``line_text``; large files are read in splits.

        A file whose name Spark doesn't support is read from a copy in the shared working folder.
        """
        lines_df = self._text(
            [self.folder / name for name in file_names if not _needs_escaping(name)]
        )
        if unsupported_names := list(filter(_needs_escaping, file_names)):
            work_folder = LakePath(self.spark, new_work_folder(self.spark, "stand-ins"))
            copies = {
                self.folder / name: work_folder / _escape_file_name(name)
                for name in unsupported_names
            }
            run_concurrently(
                self.spark,
                [partial(source.copy_to, target) for source, target in copies.items()],
            )
            original_name = F.url_decode(F.substr("source_file", F.lit(2)))
            lines_df = lines_df.union(
                self._text(copies.values()).withColumn("source_file", original_name)
            )
        return lines_df

    def read(self) -> DataFrame:
        """Read and parse all pending files."""
        return parse_lines(self.lines(self.waiting()), self.feed)

    def stream(self) -> DataFrame:
        """Stream the :meth:`lines` of each new path whose name Spark supports, regardless of file age."""
        # Only recursive lookup prevents Spark from inferring partitions from key=value subfolders.
        reader = self.spark.readStream.options(
            pathGlobFilter=f"*{FEED_FILE_MARKER}*",
            recursiveFileLookup=True,
            **FILE_STREAM_OPTIONS,
        )
        depth = re.sub(_SCHEME_AND_HOST_PATTERN, "", self.folder.qualified()).count("/")
        path = F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, "")
        is_direct_child = F.regexp_count(path, F.lit("/")) == depth + 1
        is_readable = ~scanned_file_name().rlike(_UNREADABLE_NAME_PATTERN)
        text_df = reader.text(str(self.folder.create_folder()))
        return _select_lines_with_source(text_df.filter(is_direct_child & is_readable))

    def archive(self, file_names: Sequence[str], archive_root: str) -> None:
        """Move files to ``<archive_root>/<feed>/``, keeping any earlier copy of the same name."""
        archive_folder = LakePath(self.spark, archive_root) / self.feed.name
        redelivery = 0
        remaining = set(file_names)
        while remaining:
            target = (
                archive_folder / f"redelivered-{redelivery}"
                if redelivery
                else archive_folder
            ).create_folder()
            conflicts = {name for name in remaining if (target / name).exists()}
            self.folder.move_children(remaining - conflicts, target)
            remaining, redelivery = conflicts, redelivery + 1

    def _text(self, files: Collection[LakePath]) -> DataFrame:
        if not files:
            return create_empty_df(self.spark, text_schema("source_file", "line_text"))
        return _select_lines_with_source(
            self.spark.read.text([escape_glob(str(file)) for file in files])
        )


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Read raw rows from both feeds' pending files. Fields of the other feed are null."""
    raw_df = union_feeds(
        for_each_feed(spark, lambda feed: LandingFolder(spark, landing, feed).read())
    )
    fields = dict.fromkeys(field for feed in FEEDS for field in feed.fields)
    batch_ts = batch_token(F.col("source_file")).alias("batch_ts")
    return raw_df.select("feed", "source_file", batch_ts, *fields, "corrupt_record")


def list_feed_files(
    spark: SparkSession, landing: str, archive_root: str | None = None
) -> DataFrame:
    """List ``file_name``, ``folder`` and ``modified_at`` for landing and, optionally, archived files.

    ``folder`` is the feed name, prefixed with ``archive/`` for archived files.
    """
    files = [
        {
            "file_name": entry.name,
            "folder": prefix + feed.name,
            "modified_at": entry.modified_at,
        }
        for prefix, root in (("", landing), ("archive/", archive_root))
        if root
        for feed in FEEDS
        for entry in (LakePath(spark, root) / feed.name).entries()
        if not entry.is_folder
    ]
    return spark.createDataFrame(pa.Table.from_pylist(files, _LISTING_SCHEMA))


def read_landing_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Read all pending feed files as ``folder``, ``file_name`` and ``line_text``.

    A filter on ``file_name`` prunes the other files without opening them.
    """
    folders = [LandingFolder(spark, landing, feed) for feed in FEEDS]
    lines_df = union_feeds(
        {folder.feed: folder.lines(folder.waiting()) for folder in folders}
    )
    return lines_df.withColumnsRenamed({"feed": "folder", "source_file": "file_name"})


def _needs_escaping(name: str) -> bool:
    return bool(re.search(_UNREADABLE_NAME_PATTERN, name))


def _escape_file_name(name: str) -> str:
    """Prefix the name with ``x`` and percent-encode unsafe characters, preserving the extension."""
    return "x" + re.sub(r"[%+:]|_$", lambda match: f"%{ord(match[0]):02X}", name)


def _select_lines_with_source(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        scanned_file_name().alias("source_file"), F.col("value").alias("line_text")
    )
