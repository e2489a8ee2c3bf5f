"""Tests for atomic, idempotent writes to versioned folders and stored tables."""

import pytest

from rosterlens.storage import table as tables
from rosterlens.storage.scratch import (
    cleanup_scratch,
    materialize,
    materialize_temporarily,
)
from rosterlens.storage.table import StoredTable
from rosterlens.storage.versions import VersionedFolder, published_path
from tests.support import to_multiset, local


@pytest.fixture
def rows(spark):
    def build_df(*values):
        return spark.createDataFrame(list(values), "rok string, value int").coalesce(1)

    return build_df


def test_interrupted_publish_keeps_previous_version_current(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.current()
    with output.publish() as first_path:
        (local(first_path) / "report").write_text("whole")
    with pytest.raises(InterruptedError), output.publish() as second_path:
        (local(second_path) / "report").write_text("ha")
        raise InterruptedError
    assert (local(output.current()) / "report").read_text() == "whole"


def test_rerun_after_crash_exposes_one_version_and_preserves_older_files(
    spark, tmp_path, rows
):
    table = StoredTable(spark, str(tmp_path), by_year=True)
    (tmp_path / "_notes.txt").write_text("the user's own")
    table.replace(rows(("2023", 1)))
    uncommitted_publish = VersionedFolder(spark, str(tmp_path)).publish()
    rows(("2023", 2)).write.parquet(uncommitted_publish.__enter__(), "append")
    table.replace(rows(("2024", 3)))

    assert to_multiset(
        spark.read.parquet(str(tmp_path)).select("rok", "value")
    ) == to_multiset([("2024", 3)])
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/_superseded/*").select("value")
    ) == to_multiset([(1,)])
    assert (tmp_path / "_notes.txt").exists()


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(
        FileExistsError
    ), output.publish(), output.publish() as first_commit_path:
        pass
    assert output.current() == published_path(first_commit_path)


def test_merge_replaces_and_deletes_rows_by_key(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), ["rok"], by_year=True)
    snapshot_df = table.replace(
        rows(("2023", 1), ("2023", 2), ("2024", 3), (None, 4), ("", 5))
    )
    table.merge(rows(("2023", 6), (None, 7)), cleared=rows(("2024", 0)))
    assert to_multiset(table.read()) == to_multiset([("2023", 6), (None, 7), ("", 5)])
    assert to_multiset(table.read(year=2023)) == to_multiset([("2023", 6)])
    assert snapshot_df.count() == 5


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), ["rok"])
    table.replace(rows(("2023", 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.merge(
            rows(("2023", 1), ("2024", 0)).selectExpr("rok", "int(2 / value) AS value")
        )
    assert to_multiset(table.read()) == to_multiset([("2023", 1)])


def test_batch_replay_is_idempotent_after_compaction(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SEGMENTS", 2)
    table = StoredTable(spark, str(tmp_path))
    for batch_id in [0, 0, 1, 2, 2, 3]:
        table.merge(rows(("2024", batch_id)), batch_id=batch_id)
    assert to_multiset(table.read()) == to_multiset(
        ("2024", batch_id) for batch_id in range(4)
    )
    assert len({local(file).parent for file in table.read().inputFiles()}) <= 2


def test_compacting_small_segments_does_not_rewrite_large_segment(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SEGMENTS", 4)
    table = StoredTable(spark, str(tmp_path), ["value"], by_year=True)
    large_segment_df = table.replace(
        spark.range(50_000).selectExpr("'2023' AS rok", "int(id) AS value")
    )
    for value in range(5):
        table.merge(
            rows(("2024", value)), cleared=rows((None, value + 1), (None, value + 10))
        )
    assert set(large_segment_df.inputFiles()) <= set(table.read().inputFiles())
    assert to_multiset(table.read(year=2024)) == to_multiset(
        ("2024", value) for value in range(5)
    )
    assert table.read().count() == 50_000 - len([5, *range(10, 15)])


def test_merge_newer_ignores_stale_versions(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), ["rok"])
    table.merge_newer(rows(("2023", 5), (None, 5), ("2024", None)), ["value"])
    table.merge_newer(rows(("2023", 4), (None, 6), ("2024", 0), ("2025", 1)), ["value"])
    assert to_multiset(table.read()) == to_multiset(
        [("2023", 5), (None, 6), ("2024", 0), ("2025", 1)]
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(rows(("2024", 1))).inputFiles()
    )


def test_materialize_temporarily_deletes_only_its_own_files(spark, rows):
    materialized_df = materialize(rows(("2024", 1)))
    with materialize_temporarily(spark, materialized_df) as [temp_df]:
        assert to_multiset(temp_df) == to_multiset(materialized_df)
    assert not any(local(file).exists() for file in temp_df.inputFiles())
    assert materialized_df.count() == 1


def test_cleanup_scratch_preserves_other_process_dirs(spark, rows):
    other_process_dir = (
        local(spark.conf.get("spark.checkpoint.dir"))
        / "rosterlens/scratch-of-another-process"
    )
    scratch_files = materialize(rows(("2024", 1))).inputFiles()
    other_process_dir.mkdir()
    cleanup_scratch(spark)
    assert other_process_dir.exists() and not any(
        local(file).exists() for file in scratch_files
    )
