"""Dimension table storage, range-partitioned and sorted by surrogate key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.operators.joins import prefilter_by_keys
from trailhouse.operators.keys import max_key_subquery
from trailhouse.quality.checks import require_unique
from trailhouse.session import cut_lineage
from trailhouse.sources.parquet import DIMENSION_RANGES
from trailhouse.sources.versioned import VersionedTable

# Incremental loads append to these two reserved partitions alongside the range partitions.
RECENT, CONFIRMED = 0, -1


class Dimension:
    """A dimension table mapping natural keys to surrogate keys, with an optional ``inferred`` flag.

    The natural key and surrogate key are the first two columns of ``schema``.

    Loads are append-only, so existing rows are not rewritten. New members get keys above all
    existing ranges and go into a separate partition. An inferred member is confirmed by appending
    a second row. :meth:`rebalance` compacts both kinds of row into balanced range partitions.

    ``assign(members, offset)`` assigns consecutive surrogate keys starting at ``offset + 1``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        assign: Callable[[DataFrame, Column | int], DataFrame],
        ranges: int = DIMENSION_RANGES,
    ) -> None:
        self.columns = [field.split()[0] for field in schema.split(",")]
        self.member, self.key = self.columns[:2]
        self.table = VersionedTable(
            spark, folder, f"{schema}, range_no int", "range_no", self.key
        )
        self.assign = assign
        self.ranges = ranges

    def read(self) -> DataFrame:
        """Return the current state of every member."""
        return self.read_ranges().select(self.columns)

    def read_ranges(self) -> DataFrame:
        """Return every member with its ``range_no`` partition value."""
        return self._resolved(self.table.read())

    def replace(self, members: DataFrame, ranges: int | None = None) -> None:
        """Overwrite the table with ``members``, in balanced ranges for any key distribution."""
        partitioned_df = members.select(self.columns).repartitionByRange(
            ranges or self.ranges, self.key
        )
        self.table.replace(
            partitioned_df.withColumn("range_no", F.spark_partition_id() + 1)
        )

    def rebalance(self, ranges: int | None = None) -> None:
        """Rewrite all members into balanced range partitions, preserving their keys."""
        self.replace(self.read(), ranges)

    def extend(self, incoming_df: DataFrame, verify: bool = False) -> DataFrame:
        """Insert new members from ``incoming_df`` and confirm those no longer ``inferred``.

        Returns a key lookup for the incoming members, possibly including a few others. The rest
        of the dimension is scanned but never shuffled. ``verify`` checks the full dimension for
        duplicate natural and surrogate keys before committing.
        """
        incoming_df = cut_lineage(incoming_df)
        existing_df = self.table.read()
        if self.table.exists():
            existing_df = self._resolved(
                cut_lineage(prefilter_by_keys(existing_df, incoming_df, [self.member]))
            )
            append_df = self._additions(incoming_df, existing_df)
        else:
            range_index = (
                (F.col(self.key) - 1)
                * self.ranges
                / max(incoming_df.count(), self.ranges)
            )
            append_df = self.assign(incoming_df, 0).withColumn(
                "range_no", range_index.cast("int") + 1
            )
        change = self.table.prepare(append_df, replacing=())
        if verify:
            members = change.read().filter(F.col("range_no") != CONFIRMED)
            require_unique(
                f"the dimension {self.table.folder.name}", members, *self.columns[:2]
            )
        if change.partitions:
            change.commit()
        inserted_df = change.added().filter(F.col("range_no") != CONFIRMED)
        return existing_df.unionByName(inserted_df).select(self.member, self.key)

    def _additions(self, incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        highest_ranges_df = self.table.read(
            [RECENT, max(map(int, self.table.partitions))]
        )
        new_members = incoming_df.join(existing_df, self.member, "left_anti")
        append_df = self.assign(
            new_members, max_key_subquery(highest_ranges_df, self.key)
        )
        append_df = append_df.withColumn("range_no", F.lit(RECENT))
        if "inferred" not in self.columns:
            return append_df
        non_inferred_df = incoming_df.filter("NOT inferred")
        confirmed_df = existing_df.filter("inferred").join(
            non_inferred_df, self.member, "left_semi"
        )
        confirmation_cols = {"inferred": F.lit(False), "range_no": F.lit(CONFIRMED)}
        return append_df.unionByName(confirmed_df.withColumns(confirmation_cols))

    def _resolved(self, stored_df: DataFrame) -> DataFrame:
        if str(CONFIRMED) not in self.table.partitions:
            return stored_df
        is_confirmation = F.col("range_no") == CONFIRMED
        confirmed_df = stored_df.filter(is_confirmation).select(
            self.key, F.col("inferred").alias("now")
        )
        members = stored_df.filter(~is_confirmation).join(
            confirmed_df, self.key, "left"
        )
        return members.withColumn("inferred", F.coalesce("now", "inferred")).select(
            stored_df.columns
        )
