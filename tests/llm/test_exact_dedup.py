"""Tests for exact deduplication with the digest index across loads, sessions and reruns."""

import pyarrow.parquet as pq
import pytest

from tests.helpers import data_files, get_physical_plan, rows
from tests.llm.corpora import table
from trailhouse.llm.exact_dedup import DigestIndex, hash_documents


def load(spark, records):
    return table(
        spark, "doc_id long, text string", records, clashing="digest keep_id count kept"
    )


def run_dedup(index, records, loads=1):
    return rows(
        index.deduplicate(load(index.spark, records), loads).drop("text_sha256")
    )


def test_index_persists_across_sessions_and_reruns_are_idempotent(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")
    initial_index = DigestIndex(spark, index_dir, buckets=3)
    assert run_dedup(initial_index, [(1, "a"), (2, "a")]) == rows(
        [(1, 2, 2, False), (2, 2, 2, True)]
    )
    spark.sql(f"DROP TABLE {initial_index.table}")

    index = DigestIndex(spark.newSession(), index_dir, buckets=50)
    for _ in range(2):
        assert run_dedup(index, [(7, "a"), (8, "A")]) == rows(
            [(7, 2, 1, False), (8, 8, 1, True)]
        )
    assert (index.buckets, index.read().count()) == (3, 2)


@pytest.mark.parametrize("loads", [1, 3])
def test_handles_nulls_and_duplicate_rows_regardless_of_load_count(
    spark, tmp_path, loads
):
    records = [
        (1, None),
        (9, ""),
        (4, "a"),
        (4, "a"),
        (None, "a"),
        (None, "b"),
        (2**62, " "),
    ]
    expected = [(1, 9, 2, False), (9, 9, 2, True), (4, 4, 3, True), (4, 4, 3, True)]
    expected += [(None, 4, 3, False), (None, None, 1, True), (2**62, 2**62, 1, True)]
    assert run_dedup(DigestIndex(spark, str(tmp_path), 2), records, loads) == rows(
        expected
    )


def test_index_is_sorted_and_uses_bucketed_sort_merge_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    docs = load(spark, [(n, str(n)) for n in range(99)])
    index.deduplicate(docs)
    assert len(data_files(tmp_path)) == 4
    for file in data_files(tmp_path):
        digests = pq.read_table(file)["digest"].to_pylist()
        assert digests == sorted(digests)
    plan = get_physical_plan(index.unseen(hash_documents(docs)))
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_preserves_digests_in_one_sorted_file_per_bucket(
    spark, tmp_path, buckets
):
    index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    index.deduplicate(load(spark, [(n, str(n)) for n in range(99)]), loads=2)
    compacted_index = index.compact_into(str(tmp_path / "new"), buckets)
    assert [len(data_files(tmp_path / name)) for name in ("old", "new")] == [
        4,
        buckets or 2,
    ]
    for file in data_files(tmp_path / "new"):
        digests = pq.read_table(file)["digest"].to_pylist()
        assert digests == sorted(digests)
    new_records = [(200, "7"), (201, "new")]
    assert run_dedup(compacted_index, new_records) == rows(
        [(200, 7, 1, False), (201, 201, 1, True)]
    )
    assert (index.read().count(), compacted_index.read().count()) == (99, 100)
    with pytest.raises(FileExistsError):
        index.compact_into(str(tmp_path / "new"))
