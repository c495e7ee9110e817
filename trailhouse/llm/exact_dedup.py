"""Exact deduplication against a persistent index of SHA-256 digests.

The index is a Parquet table that is bucketed and sorted by digest. New documents are hashed
map-side, reduced to one candidate per digest, sort-merge anti-joined with the index and appended.
Neither texts nor the index are ever shuffled.
"""

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.operators.joins import salted_left_join
from trailhouse.session import cut_lineage, shuffle_partitions
from trailhouse.sources.paths import LakePath, escape_glob

_SCHEMA = "digest binary, keep_id bigint"


class DigestIndex:
    """Maps the digest of every text seen so far to the ``keep_id`` of its canonical document.

    The index is stored in ``folder`` and can be reopened by later sessions. ``buckets`` applies
    only on creation, and defaults to the session's shuffle partitions. Concurrent writers are not
    supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        bucket_count_path = LakePath(spark, folder) / "buckets"
        if not bucket_count_path.exists():
            bucket_count_path.write_record(str(buckets or shuffle_partitions(spark)))
        self.buckets = int(bucket_count_path.read_record())
        self._data = (LakePath(spark, folder) / "digests").create_folder().qualified()
        self.table = (
            f"digest_index_{hashlib.sha256(self._data.encode()).hexdigest()[:32]}"
        )
        location = self._data.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )

    def read(self) -> DataFrame:
        """Refresh the index table and return its ``digest`` and ``keep_id`` rows."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, hashed_df: DataFrame) -> DataFrame:
        """Return each ``digest`` of ``hashed_df`` not yet indexed, with its largest ``doc_id``."""
        candidates_df = hashed_df.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id")
        )
        # Cut the lineage, or Spark may join before aggregating, with all copies of a text in one task.
        return self._merge_join(cut_lineage(candidates_df), "left_anti")

    def deduplicate(self, docs_df: DataFrame, loads: int = 1) -> DataFrame:
        """Add the new texts in ``docs_df`` to the index, and flag which rows to keep.

        The result has ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Texts
        must match exactly, and null is treated as empty text. An indexed text retains its
        canonical document; for a new text, the largest ``doc_id`` is kept. ``group_size`` counts
        the text's rows in ``docs_df``. Other columns are ignored.

        A backfill can be appended in ``loads`` batches, in descending id order, with the same
        result. A row is kept if its id equals ``keep_id``, so repeated rows get the same flag and
        a failed call is safe to retry. A null id sorts lowest.
        """
        hashed_df = cut_lineage(hash_documents(docs_df))
        for batch_df in _split_by_id_descending(hashed_df, loads):
            self.unseen(batch_df).write.insertInto(self.table)
        counts_df = cut_lineage(hashed_df.groupBy("digest").count())
        canonical_df = self._merge_join(counts_df, "inner")
        return salted_left_join(
            hashed_df, canonical_df, ["digest"], "doc_id", counts_df
        ).select(
            "doc_id",
            "keep_id",
            F.col("count").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def compact_into(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Write and return a copy in the empty ``folder``, with one sorted file per bucket.

        Every load adds a file to each bucket, and one task merges a whole bucket, so compact
        periodically and increase ``buckets`` as the index grows. This index is left unchanged.
        """
        if LakePath(self.spark, folder).names():
            raise FileExistsError(f"{folder} is not empty")
        compacted = DigestIndex(self.spark, folder, buckets or self.buckets)
        # Read as plain files, or Spark would drop the exchange and then split buckets over tasks.
        index_df = self.spark.read.schema(_SCHEMA).parquet(escape_glob(self._data))
        index_df.repartition(compacted.buckets, "digest").write.insertInto(
            compacted.table
        )
        return compacted

    def _merge_join(self, digests_df: DataFrame, how: str) -> DataFrame:
        bucketed_df = digests_df.repartition(self.buckets, "digest")
        return bucketed_df.join(self.read().hint("merge"), "digest", how)


def hash_documents(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the SHA-256 ``digest`` of its UTF-8 text."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return docs_df.select(F.col("doc_id").cast("long"), digest.alias("digest"))


def _split_by_id_descending(hashed_df: DataFrame, loads: int) -> Iterator[DataFrame]:
    """Split all rows by ``doc_id`` range into batches of roughly equal size, highest ids first."""
    quantiles = [load / loads for load in range(1, loads)]
    for boundary in reversed(
        hashed_df.approxQuantile("doc_id", quantiles, 0.01) if quantiles else []
    ):
        is_above_boundary = (F.col("doc_id") > boundary).eqNullSafe(True)
        yield hashed_df.filter(is_above_boundary)
        hashed_df = hashed_df.filter(~is_above_boundary)
    yield hashed_df
