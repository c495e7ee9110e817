"""Test the daily job's shuffle count and Parquet compression codec."""

import pyarrow.parquet as pq

from tests import sample
from tests.helpers import (
    data_files,
    day,
    deliver,
    raw,
    rows,
    count_shuffles_with_column,
    written_plans,
)
from trailhouse.plans.daily import run_daily_job
from trailhouse.plans.warehouse import Warehouse

SEARCH = {
    "visitor_id": 1,
    "date_time": "2021-03-01T10:00:00.000Z",
    "search_text": "rome",
}


def test_daily_job_shuffles_input_rows_once(spark, tmp_path):
    deliver(tmp_path / "landing" / "searches", "s-20210301.json", [SEARCH])
    job_dirs = [
        str(tmp_path / name) for name in ("landing", "lake", "archive", "result")
    ]
    with written_plans() as plans:
        report = run_daily_job(spark, *job_dirs)
    assert rows(report) == rows([(day("2021-03-01"), None, None, 1)])
    assert count_shuffles_with_column("search_text", plans) == 1


def test_facts_use_zstd_compression(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).load(raw(spark, searches=sample.SEARCH_ROWS))
    footers = map(pq.read_metadata, data_files(tmp_path / "fact_searches"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
