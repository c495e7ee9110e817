"""Incrementally updated current-state table with one row per visitor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.functions.places import PLACE_COLUMNS, latest_place
from trailhouse.sources.versioned import AggregatingTable, Load

SCHEMA = (
    "visitor_id string, visit_rows bigint, first_visit timestamp, last_visit timestamp, "
    "country string, region string"
)


class VisitorState:
    """Tracks each visitor's visit count, first and last visit times, and latest location.

    Each visit is a partial aggregate, and partial aggregates can be merged in any order. As a
    result, late-arriving data adds to the count without overwriting a newer location, and each
    load writes state only for the visitors it contains.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = AggregatingTable(spark, folder, SCHEMA, _merge_states)

    def read(self) -> DataFrame:
        """Return the current state of every visitor."""
        return self.table.read()

    def upsert(self, visits_df: DataFrame, load_id: Load) -> None:
        """Merge cleaned visits into the table, unless ``load_id`` has already been applied."""
        updates_df = visits_df.select(
            "visitor_id",
            F.lit(1).alias("visit_rows"),
            F.col("visit_start").alias("first_visit"),
            F.col("visit_start").alias("last_visit"),
            *PLACE_COLUMNS,
        )
        self.table.append(updates_df, load_id)


def _merge_states(states_df: DataFrame) -> DataFrame:
    return (
        states_df.groupBy("visitor_id")
        .agg(
            F.sum("visit_rows").alias("visit_rows"),
            F.min("first_visit").alias("first_visit"),
            F.max("last_visit").alias("last_visit"),
            latest_place(F.col("last_visit")).alias("place"),
        )
        .select("*", "place.country", "place.region")
        .drop("place")
    )
