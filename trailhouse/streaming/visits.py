"""Track each visitor's latest location per day from a stream of out-of-order visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.feeds import VISITORS, FeedFrames
from trailhouse.functions.places import PLACE_COLUMNS, place_sort_key
from trailhouse.operators.attribution import (
    VISITOR_DAY_KEYS,
    filter_valid_dates,
    count_latest_visits,
)
from trailhouse.operators.cleaning import clean_visitors
from trailhouse.sources.versioned import AggregatingTable, Load
from trailhouse.streaming.job import DatePartitionedJob

SCHEMA = (
    "visitor_id string, date date, date_time timestamp, country string, region string, "
    "tied_rows bigint"
)


class LiveLatestVisits(DatePartitionedJob):
    """Maintains one row per visitor and day: the latest visit, its location and its tie count.

    Each micro-batch appends its own latest visits. These are weighted by ``tied_rows`` when merged
    with other batches, so the result is independent of arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = AggregatingTable(
            spark, f"{folder}/latest_visits", SCHEMA, _merge_latest_visits, "date"
        )

    def select(self, raw_feeds: FeedFrames) -> DataFrame:
        visits_df = filter_valid_dates(clean_visitors(raw_feeds[VISITORS]))
        event_time = F.col("visit_start").alias("date_time")
        tie_count = F.lit(1).alias("tied_rows")
        return visits_df.select(
            *VISITOR_DAY_KEYS, event_time, *PLACE_COLUMNS, tie_count
        )

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        self.table.append(batch_df, load_id)


def _merge_latest_visits(candidates_df: DataFrame) -> DataFrame:
    visits_df = candidates_df.withColumnRenamed("date_time", "visit_start")
    return (
        count_latest_visits(visits_df, weight=F.col("tied_rows"))
        .groupBy(*VISITOR_DAY_KEYS, F.col("visit_start").alias("date_time"))
        .agg(F.min(place_sort_key()).alias("place"), F.sum("copies").alias("tied_rows"))
        .select(
            *VISITOR_DAY_KEYS, "date_time", "place.country", "place.region", "tied_rows"
        )
    )
