"""Predict the country of a day's searches from the visitor's visits on other days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.functions.identifiers import is_identified_visitor
from trailhouse.operators.attribution import VISITOR_DAY_KEYS
from trailhouse.session import cut_lineage

# Each source gives a candidate country: the visitor's most frequent on other days, that of their
# previous visit day, that of their next visit day, and the most frequent site-wide.
CANDIDATE_SOURCES = ("usual", "previous", "next", "commonest")
# Smoothing prior, weighted as this many examples, that favours the usual country on sparse data.
PRIOR_EXAMPLES = 20
PRIOR_RATES = {"usual": 0.8, "other": 0.1}


def impute_countries(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``predicted_country`` and ``actual_country`` for each visitor and date with a search.

    The sources give up to four candidate countries. The model is a lookup table of candidate
    accuracy, grouped by supporting sources and number of other visit days, and the candidate with
    the highest smoothed accuracy is chosen. To avoid target leakage, visitors are split into two
    folds, each scored with the other's table, so a day's own visits are neither a feature nor a
    label for its prediction.
    """
    days = cut_lineage(_build_country_candidates(visits, searches))
    candidate = F.explode_outer(
        F.array_distinct(F.array_compact(F.array(*CANDIDATE_SOURCES)))
    )
    source_flags = {
        name: F.col(name).eqNullSafe(F.col("proposal")) for name in CANDIDATE_SOURCES
    }
    candidates = days.withColumn("proposal", candidate).withColumns(source_flags)
    feature_cols = [*CANDIDATE_SOURCES, "other_days"]
    # Small enough to broadcast: at most 2 folds x 16 source combinations x 5 day counts.
    accuracy_stats = candidates.groupBy(
        (~F.col("fold")).alias("fold"), *feature_cols
    ).agg(
        F.count("actual_country").alias("tried"),
        F.count_if(F.col("proposal") == F.col("actual_country")).alias("right"),
    )
    prior = F.when(F.col("usual"), PRIOR_RATES["usual"]).otherwise(PRIOR_RATES["other"])
    accuracy = (F.zeroifnull("right") + PRIOR_EXAMPLES * prior) / (
        F.zeroifnull("tried") + PRIOR_EXAMPLES
    )
    best_candidate = F.min(F.struct((-accuracy).alias("doubt"), "proposal"))["proposal"]
    return (
        candidates.join(F.broadcast(accuracy_stats), ["fold", *feature_cols], "left")
        .groupBy(*VISITOR_DAY_KEYS, "actual_country")
        .agg(best_candidate.alias("predicted_country"))
    )


def _build_country_candidates(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Build the candidate countries for each visitor and day with a search.

    Window partitions hold one row per day, so the date range bounds their size.
    """
    country = F.col("country")
    visitor_window = Window.partitionBy("visitor_id")
    preceding_window, following_window = (
        visitor_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("date"), F.desc("date"))
    )
    other_days = F.count(country).over(visitor_window) - country.isNotNull().cast("int")
    days = cut_lineage(_visitor_days(visits, searches))
    # Excluding a day with N countries demotes at most N countries, so the top N + 1 are enough.
    top_k = 1 + days.agg(F.zeroifnull(F.max(F.size("own")))).first()[0]
    country_ranks = (
        visits.filter(country.isNotNull())
        .groupBy(country)
        .agg(F.struct((-F.count("*")).alias("rank"), country).alias("standing"))
    )
    top_countries = country_ranks.orderBy("standing").limit(top_k)
    ranked = top_countries.agg(F.sort_array(F.collect_list("standing"))).scalar()
    days = days.withColumn("ranked", ranked).withColumns(
        {
            "previous": F.last(country, ignorenulls=True).over(preceding_window),
            "next": F.last(country, ignorenulls=True).over(following_window),
            "other_days": F.least(other_days, F.lit(4)),
            "commonest": _top_country_on_other_days()["country"],
            "fold": F.xxhash64("visitor_id") > 0,
        }
    )
    search_days = days.filter("searched")
    return search_days.select(
        *VISITOR_DAY_KEYS, "actual_country", *CANDIDATE_SOURCES, "other_days", "fold"
    )


def _visitor_days(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each visitor-day's ``actual_country``, last non-null ``country`` and ``usual``.

    ``usual`` is the visitor's most frequent country on other days. ``own`` maps the day's countries
    to their visit counts. Visits without a valid timestamp still carry a location, so they count
    as one additional day.
    """
    country = F.col("country")
    visit_count = F.col("rows")
    visit_start = F.col("visit_start")
    visitor_window = Window.partitionBy("visitor_id")
    country_total = F.sum(visit_count).over(Window.partitionBy("visitor_id", "country"))
    country_rank = F.when(
        visit_count > 0, F.struct((-country_total).alias("rank"), country)
    )
    recency_key = F.struct(-F.unix_seconds(visit_start), country.isNull(), country)
    top_country = _top_country_on_other_days()
    return (
        visits.unionByName(searches, allowMissingColumns=True)
        .filter(is_identified_visitor(F.col("visitor_id")))
        .groupBy(*VISITOR_DAY_KEYS, country)
        .agg(
            F.count(country).alias("rows"),
            F.max(visit_start).alias("visit_start"),
            F.count("date_time").alias("searches"),
        )
        .repartition("visitor_id")
        .withColumn("standing", country_rank)
        .withColumn("standings", F.collect_set("standing").over(visitor_window))
        .groupBy(*VISITOR_DAY_KEYS)
        .agg(
            F.min(F.when(visit_start.isNotNull(), recency_key))["country"].alias(
                "actual_country"
            ),
            F.max(F.when(visit_count > 0, F.struct(visit_start, country)))[
                "country"
            ].alias("country"),
            F.sort_array(F.first("standings")).alias("ranked"),
            F.collect_list(
                F.when(visit_count > 0, F.struct(country, visit_count))
            ).alias("own"),
            (F.sum("searches") > 0).alias("searched"),
        )
        .withColumn("own", F.map_from_entries("own"))
        .withColumn("usual", F.when(top_country["rank"] < 0, top_country["country"]))
        .drop("ranked")
    )


def _top_country_on_other_days() -> Column:
    """Return the top entry of ``ranked`` after subtracting the day's ``own`` visit counts.

    ``ranked`` is a sorted array of structs with ``rank`` (the negated visit count) and ``country``.
    """

    def subtract_day_visits(entry: Column) -> Column:
        day_visits = F.zeroifnull(F.try_element_at("own", entry["country"]))
        return entry.withField("rank", entry["rank"] + day_visits)

    return F.array_min(
        F.transform(F.slice("ranked", 1, F.size("own") + 1), subtract_day_visits)
    )
