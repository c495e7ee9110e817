"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailhouse.llm.corpus import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "one",
    "two words",
    "12 34 !?",
    "É é É",
    "İ ǅ ß ΣΑΣ",
]
EDGE_CASE_TEXTS += [
    "a\xa0b　 c\x85d\x1ce",
    "😀️ 中文 ٣",
    "it's <|endoftext|>'ll",
    "x" * 30_000,
]
EDGE_CASE_TEXTS += [
    "same text",
    "same text",
    "Same text",
    "nul\0byte",
    "long text " * 20_000,
]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def arrow_table(schema: str, records: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, record)) for record in records]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def table(spark, schema: str, records: list[tuple], clashing: str = "") -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with a dummy column per ``clashing`` name."""
    df = spark.createDataFrame(arrow_table(schema, records)).coalesce(2)
    return df.withColumns(dict.fromkeys(clashing.split(), F.lit("junk")))


def create_documents_df(
    spark, texts: list[str | None], clashing: str = ""
) -> DataFrame:
    return table(spark, "doc_id long, text string", list(enumerate(texts)), clashing)


def write_tables(data_dir: Path, **records_by_table: list[tuple]) -> str:
    """Write every corpus table as Parquet. Tables missing from ``records_by_table`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, records_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.execute(sql).fetchall()
