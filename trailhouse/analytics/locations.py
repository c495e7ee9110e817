"""Graph analyses of conflicting locations and visitor transitions between locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.functions.identifiers import is_identified_visitor
from trailhouse.functions.places import PLACE_COLUMNS
from trailhouse.operators.attribution import get_daily_locations, filter_valid_dates
from trailhouse.operators.graphs import connected_components, page_rank
from trailhouse.session import cut_lineage


def location_conflict_groups(visits: DataFrame) -> DataFrame:
    """Assign each location to its connected component in the location conflict graph.

    Two locations conflict if one visit (same visitor, same second) is recorded in both. Each is
    linked only to the minimum location of that visit, which yields the same components as
    linking every pair. A component is identified by its minimum location.
    """
    located_visits = visits.dropna(subset=list(PLACE_COLUMNS)).withColumn(
        "node", F.struct(*PLACE_COLUMNS)
    )
    visit_window = Window.partitionBy("visitor_id", "visit_start")
    edges = (
        filter_valid_dates(_filter_identified_visitors(located_visits))
        .select("visitor_id", "visit_start", "node")
        .distinct()
        .select(
            F.col("node").alias("source"),
            F.min("node").over(visit_window).alias("target"),
        )
    )
    components = connected_components(edges)
    non_root_counts = components.groupBy("root").count()
    return (
        located_visits.select("node")
        .distinct()
        .join(components, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .join(non_root_counts, "root", "left")
        .select(
            "node.*",
            F.col("root.country").alias("group_country"),
            F.col("root.region").alias("group_region"),
            (F.zeroifnull("count") + 1).alias("group_size"),
        )
    )


def location_pagerank(visits: DataFrame) -> DataFrame:
    """Compute each location's inbound and outbound move counts and PageRank ``score``.

    Graph edges are moves: changes of location between a visitor's consecutive visit dates.
    """
    daily_locations = get_daily_locations(
        _filter_identified_visitors(visits.dropna(subset=list(PLACE_COLUMNS)))
    )
    location = F.to_json(F.struct(*PLACE_COLUMNS))
    prev_location = F.lag(location).over(
        Window.partitionBy("visitor_id").orderBy("date")
    )
    transitions = cut_lineage(
        daily_locations.select(
            prev_location.alias("source"), location.alias("target"), *PLACE_COLUMNS
        )
        .groupBy("source", "target", *PLACE_COLUMNS)
        .agg(F.count("*").alias("weight"))
    )
    is_move = F.col("source") != F.col("target")
    edges = transitions.filter(is_move)
    inbound_counts = transitions.groupBy(
        F.col("target").alias("node"), *PLACE_COLUMNS
    ).agg(F.sum(F.when(is_move, F.col("weight")).otherwise(0)).alias("moves_in"))
    outbound_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("moves_out")
    )
    return (
        inbound_counts.join(outbound_counts, "node", "left")
        .join(page_rank(inbound_counts, edges), "node")
        .select(
            *PLACE_COLUMNS,
            "moves_in",
            F.zeroifnull("moves_out").alias("moves_out"),
            "score"
        )
    )


def _filter_identified_visitors(visits: DataFrame) -> DataFrame:
    return visits.filter(is_identified_visitor(F.col("visitor_id")))
