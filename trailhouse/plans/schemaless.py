"""Schema-on-read ingestion that preserves every field in the source files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from trailhouse.feeds import Feed, for_each_feed
from trailhouse.functions.json_lines import (
    DUPLICATE_KEYS_SETTING,
    is_blank,
    parse_variant,
)
from trailhouse.plans.ingest import ingest_feed
from trailhouse.session import tuned
from trailhouse.sources.landing import LandingFolder
from trailhouse.sources.zones import RawZone

_METADATA_COLUMNS = ("source_file", "batch_ts", "corrupt_record")
_QUOTED_NAME_OR_OBJECT = re.compile(r"(`[^`]*`)|OBJECT<")


class SchemalessZone(RawZone):
    """A raw zone that stores each full JSON line in the variant column ``record``.

    Parquet files with separately inferred schemas can't be read together once a field changes
    type. Here every file has the same schema, and types are inferred on read.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: Feed) -> None:
        super().__init__(spark, folder, feed)
        metadata_fields = [
            field for field in self.schema if field.name in _METADATA_COLUMNS
        ]
        self.schema = StructType(
            [StructField("record", VariantType()), *metadata_fields]
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse non-blank lines into ``record``, keeping malformed lines in ``corrupt_record``."""
        line = F.col("line_text")
        return (
            lines_df.filter(~is_blank(line))
            .withColumn("record", parse_variant(line))
            .withColumn("corrupt_record", F.when(F.col("record").isNull(), line))
            .drop("line_text")
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("date", F.lit(None).cast("date"))


def ingest_schemaless(
    spark: SparkSession,
    landing_path: str,
    raw_path: str,
    archive_path: str | None = None,
) -> dict[Feed, DataFrame]:
    """Load the files in ``landing_path`` with all their fields, and return both stored feeds.

    Without ``archive_path`` the files are left in place, so this can run after the daily job,
    using that job's archive as input.
    """

    def load_feed(feed: Feed) -> DataFrame:
        zone = SchemalessZone(spark, raw_path, feed)
        ingest_feed(LandingFolder(spark, landing_path, feed), zone, archive_path)
        return zone.read()

    with tuned(spark, DUPLICATE_KEYS_SETTING, "true"):
        return for_each_feed(spark, load_feed)


def infer_schema(df: DataFrame) -> StructType:
    """Infer the merged schema of all ``record`` values, including nested fields.

    Fields with conflicting types are widened to string. So are fields inferred as double, since
    a double would lose precision on large integers in the same field.
    """
    variant_schema = df.agg(F.schema_of_variant_agg("record")).first()[0]
    ddl = _QUOTED_NAME_OR_OBJECT.sub(
        lambda match: match[1] or "STRUCT<", variant_schema
    )
    return (
        StructType()
        if ddl == "VOID"
        else _widen_conflicts_to_string(DataType.fromDDL(ddl))
    )


def expand_records(df: DataFrame) -> DataFrame:
    """Expand ``record`` into one typed column per top-level field.

    Column name collisions (case-insensitive) are resolved by appending underscores.
    """
    schema = infer_schema(df)
    other_columns = [name for name in df.columns if name != "record"]
    used_names = {name.lower() for name in other_columns}
    output_schema = StructType()
    for field in schema:
        name = field.name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        output_schema.add(name, field.dataType)
    typed_df = df.withColumn(
        "record", F.col("record").try_cast(schema).cast(output_schema)
    )
    return typed_df.select(*other_columns, "record.*")


def _widen_conflicts_to_string(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, _widen_conflicts_to_string(f.dataType))
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_widen_conflicts_to_string(data_type.elementType))
    return (
        StringType()
        if isinstance(data_type, (VariantType, NullType, DoubleType))
        else data_type
    )
