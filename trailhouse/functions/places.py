"""Expressions for selecting a single location from a visitor's visits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACE_COLUMNS = ("country", "region")


def place_sort_key(*leading_keys: Column) -> Column:
    """Build a struct with ``country`` and ``region`` whose minimum is the preferred location.

    Orders by ``leading_keys``, then country, then region, with nulls last. Using ``min`` instead
    of a window rank lets Spark partially aggregate skewed visitor keys before the shuffle.
    """
    return F.struct(
        *leading_keys,
        F.col("country").isNull().alias("no_country"),
        "country",
        F.col("region").isNull().alias("no_region"),
        "region",
    )


def latest_place(time: Column) -> Column:
    """Aggregate to the preferred location among the rows with the latest non-null ``time``."""
    return F.min(
        F.when(time.isNotNull(), place_sort_key((-F.unix_micros(time)).alias("age")))
    )
