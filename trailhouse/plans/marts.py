"""Data marts that let reports avoid a full scan of both feeds."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhouse.functions.places import PLACE_COLUMNS
from trailhouse.operators import dimensions
from trailhouse.operators.attribution import summarise_visitor_days
from trailhouse.session import cut_lineage, run_concurrently
from trailhouse.sources.parquet import store_table


def write_geo_dimension(visits_df: DataFrame, output_path: str) -> DataFrame:
    """Write the geo dimension and return each location with its ``visit_rows`` count."""
    location_counts_df = cut_lineage(
        visits_df.groupBy(*PLACE_COLUMNS).agg(F.count("*").alias("visit_rows"))
    )
    dim_geo_df = store_table(
        dimensions.geo_dimension(location_counts_df), f"{output_path}/dim_geo"
    )
    return dimensions.add_geo_key(location_counts_df, dim_geo_df).select(
        *PLACE_COLUMNS, "geokey", "visit_rows"
    )


def write_visitor_day_mart(
    visits_df: DataFrame, searches_df: DataFrame, output_path: str
) -> DataFrame:
    """Write a visitor-day fact table, partitioned by date, with visitor, date and geo dimensions.

    The feeds are scanned once; all three dimensions are derived from the aggregate. Returns the
    stored fact table.
    """
    visitor_days_df = cut_lineage(summarise_visitor_days(visits_df, searches_df))
    with_visits_df = visitor_days_df.filter("visit_rows > 0")
    search_only_df = visitor_days_df.filter("visit_rows = 0")
    dimension_dfs = {
        "dim_visitor": dimensions.build_visitor_dimension(
            with_visits_df, search_only_df
        ),
        "dim_date": dimensions.build_date_dimension(with_visits_df, search_only_df),
        "dim_geo": dimensions.geo_dimension(visitor_days_df),
    }
    dim_visitor_df, dim_date_df, dim_geo_df = run_concurrently(
        visitor_days_df.sparkSession,
        [
            partial(store_table, df, f"{output_path}/{name}")
            for name, df in dimension_dfs.items()
        ],
    )
    # Each visitor has at most one row per day here, so this join needs no salting.
    keyed_df = dimensions.add_date_key(
        visitor_days_df.join(dim_visitor_df, "visitor_id"), dim_date_df
    )
    return store_table(
        dimensions.add_geo_key(keyed_df, dim_geo_df),
        f"{output_path}/fact_visitor_day",
        "date",
    )
