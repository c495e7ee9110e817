"""Definitions of the website's two feeds, and helpers for processing them together."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trailhouse.session import run_concurrently

T = TypeVar("T")


def text_schema(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


@dataclass(frozen=True)
class Feed:
    """A stream of JSON Lines files from the website.

    Producers quote ids, numbers and booleans inconsistently, so every field is declared
    as a string and cast to its target type during cleaning.
    """

    name: str
    fields: tuple[str, ...]
    time_column: str
    clean_schema: str

    @property
    def raw_schema(self) -> StructType:
        """The all-string schema of the declared fields plus the ``source_file`` lineage column."""
        return text_schema(*self.fields, "source_file")


VISITORS = Feed(
    name="visitors",
    fields=(
        "visitor_id",
        "visit_start",
        "country",
        "region",
        "hits_avg",
        "logged_in",
        "visits",
        "entry_page",
    ),
    time_column="visit_start",
    clean_schema=(
        "visitor_id string, visit_start timestamp, country string, region string, hits_avg int, "
        "logged_in boolean, visits int, entry_page string, source_file string, date date"
    ),
)
SEARCHES = Feed(
    name="searches",
    fields=("visitor_id", "date_time", "search_text"),
    time_column="date_time",
    clean_schema=(
        "visitor_id string, date_time timestamp, search_text string, source_file string, date date"
    ),
)
FEEDS = (VISITORS, SEARCHES)

FeedFrames = Mapping[Feed, DataFrame]


def union_feeds(feed_dfs: FeedFrames) -> DataFrame:
    """Union the feeds by name with a leading ``feed`` column, filling missing columns with null."""
    tagged_dfs = [
        df.select(F.lit(feed.name).alias("feed"), "*") for feed, df in feed_dfs.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def split_by_feed(df: DataFrame) -> dict[Feed, DataFrame]:
    """Split a DataFrame by its ``feed`` column."""
    return {feed: df.filter(F.col("feed") == feed.name).drop("feed") for feed in FEEDS}


def for_each_feed(spark: SparkSession, action: Callable[[Feed], T]) -> dict[Feed, T]:
    """Run ``action`` for both feeds concurrently and return the results keyed by feed."""
    return dict(
        zip(FEEDS, run_concurrently(spark, [partial(action, feed) for feed in FEEDS]))
    )
