"""Helpers for reading, writing and partitioning the lake's Parquet files."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailhouse.session import cut_lineage, tuned
from trailhouse.sources.paths import escape_glob

COMPRESSION = "snappy"
DIMENSION_RANGES = 20
MIN_FILE_ROWS = 10_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    sort_by: str | None = None,
    compression: str = COMPRESSION,
) -> None:
    """Write ``rows`` to a new folder, with one subfolder per value of ``partition_by``.

    Rebalancing produces reasonably sized files for each partition and, unlike ``repartition``,
    splits skewed partitions across tasks. ``sort_by`` sorts the rows within these files.
    """
    if partition_by:
        rows = rows.hint("rebalance", partition_by)
        output_df = (
            rows.sortWithinPartitions(partition_by, sort_by) if sort_by else rows
        )
        write_partitions(output_df, path, partition_by, compression)
    else:
        rows.write.parquet(path, compression=compression)


def write_partitions(
    rows: DataFrame, path: str, partition_by: str, compression: str = COMPRESSION
) -> None:
    """Write rows whose distribution across tasks already matches the desired file layout."""
    # AQE coalesces partitions by size alone, which would leave one task writing every small file.
    with tuned(
        rows.sparkSession,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "1k",
    ):
        rows.write.parquet(path, partitionBy=partition_by, compression=compression)


def needs_repartition(rows: DataFrame, partition_by: str) -> bool:
    """Check whether :func:`write_partitions` would write many small files that a shuffle could merge."""
    task_values_df = rows.select(
        F.spark_partition_id().alias("task"), F.col(partition_by).alias("value")
    )
    rows_per_file_df = task_values_df.groupBy("task", "value").count()
    num_files, num_tasks, num_values, num_rows = rows_per_file_df.agg(
        F.count("*"),
        F.count_distinct("task"),
        F.count_distinct("value"),
        F.sum("count"),
    ).first()
    return (
        num_files > 2 * (num_tasks + num_values)
        and num_rows < num_files * MIN_FILE_ROWS
    )


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the input split size so tasks can sort by partition without spilling."""
    return tuned(spark, "spark.sql.files.maxPartitionBytes", "32m")


def read_folders(
    spark: SparkSession, schema: StructType, base_path: str, folders: Sequence[str]
) -> DataFrame:
    """Read ``folders``, inferring partition values from their paths relative to ``base_path``."""
    if not folders:
        return create_empty_df(spark, schema)
    # By default Spark launches one listing task per folder.
    parallelism = spark.sparkContext.defaultParallelism
    with tuned(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    ):
        reader = spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*map(escape_glob, folders)).select(schema.names)


def store_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` with :func:`write_table` and read them back."""
    write_table(rows, path, partition_by)
    return read_folders(rows.sparkSession, rows.schema, path, [path])


def write_dimension(
    dimension_df: DataFrame, key: str, path: str, num_partitions: int = DIMENSION_RANGES
) -> DataFrame:
    """Write a dimension range-partitioned and sorted by key, so a key lookup reads one range."""
    # Sampling the range boundaries is a separate pass, which must not reassign the keys.
    partitioned_df = cut_lineage(dimension_df).repartitionByRange(num_partitions, key)
    return store_table(partitioned_df.sortWithinPartitions(key), path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def collect_partition_values(rows: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a partition or file name column, which stay few at any row count."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def format_partition_value(value: object) -> str:
    """Format a date, boolean or string as a partition value. Null maps to the empty string."""
    if value is None:
        return ""
    return str(value).lower() if isinstance(value, bool) else str(value)


def folder_partition(folder_name: str) -> str:
    """Parse the value from a ``column=value`` folder name, matching :func:`format_partition_value`."""
    value = unquote(folder_name.partition("=")[2])
    return "" if value == _NULL_PARTITION else value
