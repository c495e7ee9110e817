"""Helpers for building test inputs and comparing results."""

import datetime as dt
import json
import re
import threading
from collections import Counter
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from trailhouse.feeds import SEARCHES, VISITORS
from trailhouse.session import cut_lineage
from trailhouse.sources.tables import SCHEMAS

HOT_KEY_COLUMNS = {"_hash", "_slices"}

_SPARK_TYPES = {"varchar": "string", "integer": "int"}
_EXPLAIN_LOCK = threading.Lock()


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def crash_at(cls: type, method: str, predicate=lambda *args, **kwargs: True):
    """Inject a failure into ``cls.method`` calls matching ``predicate`` and assert it is raised."""
    original = getattr(cls, method)

    def inject_failure(*args, **kwargs):
        if predicate(*args, **kwargs):
            raise InjectedFailure("provoked by the test")
        return original(*args, **kwargs)

    with mock.patch.object(cls, method, inject_failure), pytest.raises(
        Exception, match="provoked"
    ):
        yield


def day(iso_date: str) -> dt.date:
    return dt.date.fromisoformat(iso_date)


def create_df(spark, schema: StructType | str, records: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    parsed = F.from_json(F.lit(json.dumps(row_dicts, default=str)), ArrayType(schema))
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def make_visit(
    visitor,
    start,
    country=None,
    region=None,
    file="visits-20210127.json",
    **extra_fields,
) -> dict:
    location = {"country": country, "region": region}
    return {
        "visitor_id": visitor,
        "visit_start": start,
        **location,
        "source_file": file,
        **extra_fields,
    }


def make_search(
    visitor, timestamp, file="searches-20210127.json", **extra_fields
) -> dict:
    """Build a raw search record, converting a visit-format ``timestamp`` to the search format."""
    if timestamp and " " in timestamp:
        timestamp = timestamp.replace(" ", "T") + ".000Z"
    return {
        "visitor_id": visitor,
        "date_time": timestamp,
        "source_file": file,
        **extra_fields,
    }


def raw(spark, visits=(), searches=()) -> dict:
    return {
        VISITORS: create_df(spark, VISITORS.raw_schema, list(visits)),
        SEARCHES: create_df(spark, SEARCHES.raw_schema, list(searches)),
    }


def deliver(directory: Path, filename: str, records: list) -> Path:
    """Write a JSON Lines file to ``directory``. String records are written verbatim."""
    directory.mkdir(parents=True, exist_ok=True)
    lines = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    (directory / filename).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return directory / filename


def rows(result: DataFrame | list) -> Counter:
    """Return the rows as a multiset, with floats rounded to ten significant digits."""
    collected = result.collect() if isinstance(result, DataFrame) else result
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in collected
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, exclude_columns=()
) -> None:
    """Assert column names, types and rows match the DuckDB query, ignoring ``exclude_columns``."""
    expected = connect_duckdb(data_dir).execute(sql)
    duckdb_types = [
        (name, str(dtype).lower()) for name, dtype, *_ in expected.description
    ]
    actual_df = df.drop(*exclude_columns)
    assert set(exclude_columns) <= set(df.columns)
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_types
    ]
    assert rows(actual_df) == rows(expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with mock.patch("builtins.print") as mock_print:
        df.explain("formatted")
    return mock_print.call_args.args[0]


@contextmanager
def written_plans():
    """Capture the physical plan of each Parquet write, keyed by output path."""
    original, plans = DataFrameWriter.parquet, {}

    def capture_plan_and_write(writer, path, *args, **kwargs):
        with _EXPLAIN_LOCK:
            plans[path] = get_physical_plan(writer._df)
        original(writer, path, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def broadcast_columns(spark, build_df: Callable[[], DataFrame]) -> set[str]:
    """Return all columns broadcast while computing a DataFrame and its intermediate checkpoints."""
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as mock_checkpoint:
        cut_lineage(build_df())
    plans = "".join(
        get_physical_plan(call.args[0]) for call in mock_checkpoint.call_args_list
    )
    inputs = re.findall(r"\) BroadcastExchange\nInput.*", plans)
    return set(re.findall(r"(\w+)#", "".join(inputs)))


def count_shuffles_with_column(column: str, plans: dict[str, str]) -> int:
    """Count the shuffles in ``plans`` whose input includes ``column``."""
    inputs = re.findall(r"\) Exchange\nInput.*", "".join(plans.values()))
    return sum(f"{column}#" in columns for columns in inputs)


def data_files(directory: Path) -> set[Path]:
    """Return the Parquet data files under ``directory``, excluding manifests and the run log."""
    files = directory.rglob("*.parquet")
    return {file for file in files if not {"_manifest", "run_log"} & set(file.parts)}


def count_parquet_rows(files: set[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def corrupt_data_files(directory: Path, *patterns: str) -> None:
    """Corrupt the data files in matching subdirectories so that any job reading them fails."""
    for pattern in patterns:
        files = list(directory.rglob(f"{pattern}/*.parquet"))
        assert files
        for file in files:
            file.write_text("made-up junk in the place of a Parquet file")
