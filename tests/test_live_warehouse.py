"""Tests for micro-batch caching behaviour in the streaming warehouse loader."""

from tests import sample
from tests.helpers import raw
from trailhouse.streaming.job import await_all, read_inbox_streams
from trailhouse.streaming.warehouse import LiveWarehouse


def test_micro_batch_is_fully_loaded_without_caching(spark, tmp_path, monkeypatch):
    for feed, feed_df in raw(spark, sample.VISITS, sample.SEARCH_ROWS).items():
        feed_df.write.parquet(str(tmp_path / "inbox" / feed.name))
    loader = LiveWarehouse(spark, str(tmp_path / "warehouse"))
    apply_calls = []
    monkeypatch.setattr(
        loader, "apply", lambda df, _: apply_calls.append((df.is_cached, df.count()))
    )
    await_all(
        [loader.start(read_inbox_streams(spark, str(tmp_path / "inbox")), every=None)]
    )
    assert apply_calls == [(False, len(sample.VISITS) + len(sample.SEARCH_ROWS))]
