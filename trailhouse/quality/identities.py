"""Audits of visitor ids that distort metrics: variants of the same id, and high-volume ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.feeds import SEARCHES, VISITORS, union_feeds
from trailhouse.functions.identifiers import canonical_id
from trailhouse.operators.dimensions import count_rows_by_key


def find_visitor_id_variants(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the ids that share a ``canonical_id``, with the variant count as ``spellings``."""
    return (
        count_rows_by_key(visits, searches, "visitor_id")
        .withColumn("canonical_id", canonical_id(F.col("visitor_id")))
        .withColumn("spellings", F.count("*").over(Window.partitionBy("canonical_id")))
        .filter(F.col("spellings") > 1)
        .select("visitor_id", "canonical_id", "spellings", "visit_rows", "search_rows")
    )


def find_top_visitors(
    visits: DataFrame, searches: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each feed's ``top_n`` ids by row count, with their feed share and peak daily count."""
    events = union_feeds({VISITORS: visits, SEARCHES: searches})
    dated_row_count = F.when(F.col("date").isNotNull(), F.col("count")).otherwise(0)
    rank_window = Window.partitionBy("feed").orderBy(F.desc("row_count"), "visitor_id")
    # Spark applies the top-N limit within each partition before the window's shuffle.
    top_visitors = (
        events.groupBy("feed", "visitor_id", "date")
        .count()
        .groupBy("feed", "visitor_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.max(dated_row_count).alias("peak_day_rows"),
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
    )
    feed_sizes = events.groupBy("feed").agg(F.count("*").alias("feed_rows"))
    share = (F.col("row_count") / F.col("feed_rows")).alias("share")
    return top_visitors.join(F.broadcast(feed_sizes), "feed").select(
        "feed", "position", "visitor_id", "row_count", share, "peak_day_rows"
    )
