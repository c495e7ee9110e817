"""Incrementally load the star schema as source files arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from trailhouse.feeds import Feed, FeedFrames, union_feeds, split_by_feed
from trailhouse.plans.warehouse import Warehouse
from trailhouse.sources.versioned import Load
from trailhouse.sources.zones import RawFileSet
from trailhouse.streaming.job import StreamJob


class LiveWarehouse(StreamJob):
    """Loads each micro-batch into a new or existing :class:`Warehouse` at ``folder``.

    Both feeds run in one query so that a single writer assigns all surrogate keys.
    """

    # A load reads each feed only twice, which is cheaper than caching the wide raw rows.
    caches_batches = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.warehouse = Warehouse(spark, folder)

    def select(self, raw_feeds: FeedFrames) -> DataFrame:
        return union_feeds(raw_feeds)

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        self.warehouse.load(split_by_feed(batch_df), load_id)
        self.warehouse.compact()

    def withdraw(
        self,
        withdrawn: Mapping[Feed, RawFileSet],
        retained: Mapping[Feed, RawFileSet],
        load_id: Load,
    ) -> None:
        for files in withdrawn.values():
            self.warehouse.remove(files, load_id)
