"""Supervised bot detection, trained on manually labelled visitor IDs."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.functions.places import PLACE_COLUMNS
from trailhouse.models.automation import build_behaviour_features
from trailhouse.session import cut_lineage

NUM_FOLDS = 5
NUM_TREES = 60
TREE_DEPTH = 9

# All features are non-negative, so a tree split can isolate this missing-value sentinel.
_MISSING = -1.0


def classify_visitors(
    visits: DataFrame, searches: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the bot ``probability`` and known ``label`` of each visitor in either feed.

    ``labels`` has one row of ``visitor_id`` and ``automated`` per reviewed ID. A random forest is
    trained on the non-null labels, using the volume, timing and diversity of searches and visits.
    A fifth of the IDs are ``held_out`` of training for evaluation. If either class is missing from
    the training set, every visitor gets the fraction of bots in that set.
    """
    metrics = build_behaviour_features(visits, searches).join(
        _build_diversity_features(visits, searches), "visitor_id"
    )
    features = [F.coalesce(name, F.lit(_MISSING)) for name in metrics.columns[1:]]
    visitors = cut_lineage(
        metrics.join(labels, "visitor_id", "left").select(
            "visitor_id",
            (F.crc32("visitor_id") % NUM_FOLDS == 0).alias("held_out"),
            F.col("automated").alias("label"),
            F.array(*features).alias("features"),
        )
    ).withColumns(
        {"features": array_to_vector("features"), "target": F.col("label").cast("int")}
    )
    train_df = visitors.filter(~F.col("held_out") & F.col("label").isNotNull())
    n_examples, n_bots = train_df.agg(F.count("*"), F.count_if("label")).first()
    if 0 < n_bots < n_examples:
        forest = RandomForestClassifier(
            labelCol="target", numTrees=NUM_TREES, maxDepth=TREE_DEPTH
        )
        visitors = forest.setSeed(0).fit(train_df).transform(visitors)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit(n_bots / max(n_examples, 1))
    return visitors.select(
        "visitor_id", "held_out", "label", probability.alias("probability")
    )


def _build_diversity_features(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Compute distinct count, distinct ratio and the mode's row share per visitor and attribute."""

    def time_bucket(timestamp_col: str, bucket_ms: int, n_buckets: int) -> Column:
        return F.pmod(
            F.floor(F.unix_millis(timestamp_col) / bucket_ms), F.lit(n_buckets)
        )

    visit_attributes = {
        "place": F.struct(*PLACE_COLUMNS),
        "page": F.col("entry_page"),
        "hits": F.col("hits_avg"),
        "counter": F.col("visits"),
        "visit_hour": time_bucket("visit_start", 3_600_000, 24),
        "visit_minute": time_bucket("visit_start", 300_000, 12),
    }
    search_attributes = {
        "text": F.col("search_text"),
        "search_hour": time_bucket("date_time", 3_600_000, 24),
        "search_minute": time_bucket("date_time", 300_000, 12),
        "search_second": time_bucket("date_time", 5_000, 12),
    }

    def hash_and_unpivot(df: DataFrame, attributes: dict[str, Column]) -> DataFrame:
        hashed = [F.xxhash64(value).alias(name) for name, value in attributes.items()]
        return df.select("visitor_id", *hashed).unpivot(
            "visitor_id", None, "aspect", "value"
        )

    def build_aggregates(attribute: str) -> list[Column]:
        row_count = F.when(F.col("aspect") == attribute, F.col("count"))
        return [
            F.count(row_count).alias(f"{attribute}_values"),
            (F.count(row_count) / F.sum(row_count)).alias(f"{attribute}_variety"),
            (F.max(row_count) / F.sum(row_count)).alias(f"{attribute}_commonest"),
        ]

    values = hash_and_unpivot(visits, visit_attributes).union(
        hash_and_unpivot(searches, search_attributes)
    )
    counts = values.groupBy("visitor_id", "aspect", "value").count()
    columns = [
        column
        for attribute in visit_attributes | search_attributes
        for column in build_aggregates(attribute)
    ]
    return counts.groupBy("visitor_id").agg(*columns)
