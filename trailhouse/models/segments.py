"""Segment visitors by behaviour using k-means clustering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.functions.identifiers import is_identified_visitor
from trailhouse.models.k_means import cluster
from trailhouse.session import cut_lineage


def summarise_visitor_behaviour(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Aggregate visit, search, hit and login metrics for each identified visitor with a visit."""
    search_counts = searches.groupBy("visitor_id").count()
    return (
        visits.filter(is_identified_visitor(F.col("visitor_id")))
        .groupBy("visitor_id")
        .agg(
            F.count("*").alias("visit_rows"),
            F.greatest(F.avg("hits_avg"), F.lit(0.0)).alias("mean_hits"),
            (F.count_if("logged_in") / F.count("*")).alias("login_share"),
        )
        .join(search_counts.hint("merge"), "visitor_id", "left")
        .withColumn("search_rows", F.zeroifnull("count"))
        .select("visitor_id", "visit_rows", "search_rows", "mean_hits", "login_share")
    )


def segment_visitors(
    visits: DataFrame, searches: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Return :func:`summarise_visitor_behaviour` with each visitor's zero-based ``segment``.

    Volume features are log-transformed so that a crawler doesn't form its own cluster.
    """
    behaviour = cut_lineage(summarise_visitor_behaviour(visits, searches))
    log_volumes = [F.log1p(name) for name in ("visit_rows", "search_rows", "mean_hits")]
    features = _standardise_features(behaviour, [*log_volumes, F.col("login_share")])
    points = behaviour.withColumn("point", F.array(*features))
    clustered = cluster(points, "visitor_id", num_segments, len(features))
    return clustered.select(*behaviour.columns, F.col("cluster").alias("segment"))


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    stats = df.agg(*(F.array(F.avg(x), F.stddev_pop(x)) for x in features)).first()
    return [
        (x - mean) / stddev if (stddev or 0) > 1e-12 else F.lit(0.0)
        for x, (mean, stddev) in zip(features, stats)
    ]
