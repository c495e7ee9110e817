"""The four star schema tables and the queries that span them."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhouse.feeds import SEARCHES, VISITORS, FeedFrames, union_feeds
from trailhouse.functions.json_lines import flatten_scalars
from trailhouse.operators import dimensions
from trailhouse.operators.attribution import VISITOR_DAY_SURROGATE_KEYS
from trailhouse.operators.reports import build_daily_search_report


@dataclass(frozen=True)
class StarSchema:
    """The visitor and date dimensions, and each feed's fact table."""

    visitors: DataFrame
    dates: DataFrame
    facts: FeedFrames

    def table_sizes(self) -> DataFrame:
        """Return each table's row count, distinct key counts and number of undated rows."""
        tables = {"dim_visitor": self.visitors, "dim_date": self.dates}
        tables |= {f"fact_{feed.name}": fact_df for feed, fact_df in self.facts.items()}
        return reduce(
            DataFrame.union,
            [_compute_table_stats(name, df) for name, df in tables.items()],
        )

    def daily_activity(self) -> DataFrame:
        """Count fact rows, visitors and visitors in both feeds per date, including the null date."""
        in_both_feeds = (F.col("visit_rows") > 0) & (F.col("search_rows") > 0)
        daily_counts_df = (
            self._visitor_days()
            .groupBy("datekey")
            .agg(
                F.sum("visit_rows").alias("visit_rows"),
                F.sum("search_rows").alias("search_rows"),
                F.count("*").alias("visitors"),
                F.count_if(in_both_feeds).alias("shared_visitors"),
            )
        )
        joined_df = daily_counts_df.join(F.broadcast(self.dates), "datekey", "left")
        return joined_df.select("date", *daily_counts_df.columns[1:])

    def visitor_activity(self, known_visitors_df: DataFrame) -> DataFrame:
        """Count fact rows and active dates per visitor, flagging unknown visitors as ``is_new``."""
        totals_df = (
            self._visitor_days()
            .groupBy("visitorkey")
            .agg(
                F.sum("visit_rows").alias("visit_rows"),
                F.sum("search_rows").alias("search_rows"),
                F.count("datekey").alias("active_dates"),
            )
        )
        return (
            self.visitors.join(totals_df, "visitorkey", "left")
            .join(
                known_visitors_df.select("visitorkey", F.lit(False).alias("is_new")),
                "visitorkey",
                "left",
            )
            .select("visitor_id", "visitorkey", "is_new", *totals_df.columns[1:])
            .fillna(0)
            .fillna({"is_new": True})
        )

    def undeclared_values(self) -> DataFrame:
        """Explode undeclared fields into one row per scalar. Fact rows with none get null values."""
        events_df = union_feeds(
            {
                feed: fact_df.withColumnRenamed(feed.time_column, "event_time")
                for feed, fact_df in self.facts.items()
            }
        )
        exploded_values = F.inline_outer(flatten_scalars(F.col("other_fields")))
        return events_df.select(
            "feed", "source_file", "visitor_id", "event_time", exploded_values
        )

    def _visitor_days(self) -> DataFrame:
        visits_df = self.facts[VISITORS]
        searches_df = self.facts[SEARCHES]
        return dimensions.count_rows_by_key(
            visits_df, searches_df, "datekey", "visitorkey"
        )


def build_report_from_facts(facts: FeedFrames) -> DataFrame:
    """Build the daily search report, matching visits to searches on their surrogate keys."""
    return build_daily_search_report(
        facts[VISITORS], facts[SEARCHES], keys=VISITOR_DAY_SURROGATE_KEYS
    )


def _compute_table_stats(table_name: str, df: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    has_visitor_key = "visitorkey" in df.columns
    has_date_key = "datekey" in df.columns
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        (F.count_distinct("visitorkey") if has_visitor_key else zero).alias(
            "visitor_keys"
        ),
        (F.count_distinct("datekey") if has_date_key else zero).alias("date_keys"),
        (F.count_if(F.col("datekey").isNull()) if has_date_key else zero).alias(
            "undated_rows"
        ),
    )
