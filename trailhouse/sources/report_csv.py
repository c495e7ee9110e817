"""Read and write the daily report as a single CSV file."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from trailhouse.operators.reports import REPORT_KEY, REPORT_SCHEMA
from trailhouse.sources.paths import LakePath, StagingFolder, escape_glob

REPORT_FILE = "daily_search_report.csv"

# RFC 4180 quoting. Null is an empty field and an empty string is "". Whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(report_df: DataFrame, folder: str) -> None:
    """Write the report to ``folder``, overwriting only the previous report file.

    Only the final stage runs in a single task, after aggregation to one row per date and location.
    """
    output_folder = LakePath(report_df.sparkSession, folder)
    staging = StagingFolder(output_folder)
    sorted_df = (
        report_df.select(*REPORT_KEY, "count")
        .repartition(1)
        .sortWithinPartitions(*REPORT_KEY)
    )
    sorted_df.write.options(**_CSV_OPTIONS).csv(str(staging))
    (part_file,) = [name for name in staging.names() if name.endswith(".csv")]
    (staging / part_file).replace(output_folder / REPORT_FILE)
    staging.discard()


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the report written by :func:`write_report`, preserving its values exactly."""
    reader = spark.read.schema(REPORT_SCHEMA).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    # Spark also reads "" as null unless nullValue is a sentinel that never occurs in the data.
    return reader.option("nullValue", uuid.uuid4().hex).csv(
        escape_glob(f"{folder}/{REPORT_FILE}")
    )
