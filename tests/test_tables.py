"""Tests for partition overwrites, table compaction and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.rows import count_rows, index_by_key, get_input_files, frame
from wingledger.plans import maintenance
from wingledger.schemas import LONG, STRING, build_schema
from wingledger.sources import scratch
from wingledger.sources.filesystem import Folder
from wingledger.sources.tables import Snapshot, MicroBatch, Table

SCHEMA = build_schema(["n"], batch=STRING, n=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, ["batch"])


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, SCHEMA, list(values))


def test_string_partition_values_round_trip_unchanged(table, rows):
    batches = ["020220802", "a/b=c %20*", "", "1.50"]
    table.append(rows(*((batch, n) for n, batch in enumerate(batches))))
    reopened_table = Table.open(table.spark, table.path)
    assert index_by_key(reopened_table.read(), "n", "batch") == dict(enumerate(batches))
    reopened_table.replace_present(rows(*((batch, 9) for batch in batches)))
    assert index_by_key(table.read(), "batch", "n") == dict.fromkeys(batches, 9)


def test_replace_overwrites_only_specified_partitions_even_without_new_rows(
    table, rows
):
    table.append(rows(("a", 1), ("b", 2), ("c", 3)))
    original_df = table.read()
    table.replace(rows(("a", 4)), batch=["a", "b"])
    assert count_rows(table.read()) == {("a", 4): 1, ("c", 3): 1}
    assert count_rows(original_df, "n") == {1: 1, 2: 1, 3: 1}
    superseded_folders = count_rows(maintenance.superseded_folders(table), "folder")
    assert sorted(folder.rpartition("/")[2] for folder in superseded_folders) == [
        "batch=a",
        "batch=b",
    ]


def test_schema_violation_leaves_table_unchanged(table, rows):
    table.append(rows(("a", 1)))
    with pytest.raises(PySparkException, match="n is required"):
        table.replace(rows(("a", 2), ("b", None)))
    with pytest.raises(ValueError, match="not in the table's schema"):
        table.replace(rows(("a", 2)).selectExpr("*", "1 AS extra"))
    assert count_rows(table.read()) == {("a", 1): 1}


def test_replayed_micro_batch_is_applied_once(table, rows):
    for micro_batch in (
        MicroBatch("one", 0),
        MicroBatch("one", 0),
        MicroBatch("other", 0),
    ):
        table.append(rows((micro_batch.stream, 1)), micro_batch)
    assert count_rows(table.read(), "batch") == {"one": 1, "other": 1}


def test_last_commit_wins_for_concurrent_partition_writes(table, rows):
    table.append(rows(("a", 1)))
    pending_write = table.write(rows(("a", 2)))
    Table.open(table.spark, table.path).replace(rows(("a", 3)))
    assert count_rows(table.read(), "n") == {3: 1}
    table.publish(pending_write, [("a",)])
    assert count_rows(table.read(), "n") == {2: 1}


def test_publish_does_not_list_or_read_previous_runs(table, rows, monkeypatch):
    table.append(rows(("a", 1)))
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "glob")
        patch.delattr(Folder, "read")
        table.append(rows(("b", 2)), MicroBatch("stream", 7, may_be_replay=False))
        table.replace(rows(("a", 3)), batch=["a"])
    assert count_rows(table.read(), "n") == {2: 1, 3: 1}


def test_snapshot_remains_single_parquet_directory_after_compaction(
    spark, tmp_path, rows
):
    snapshot = Snapshot(spark, str(tmp_path / "snapshot"), SCHEMA, ["batch"])
    snapshot.replace(rows(("gone", 0)))
    snapshot.replace(rows(("a", 1), ("b", 3)).union(rows(("a", 2))))
    maintenance.compact(Table.open(spark, snapshot.path))
    parquet_df = spark.read.parquet(snapshot.location())
    assert (
        index_by_key(parquet_df, "n", "batch") == {1: "a", 2: "a", 3: "b"}
        and len(parquet_df.inputFiles()) == 2
    )
    with pytest.raises(ValueError, match="as a whole"):
        snapshot.append(rows(("a", 4)))


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(table, rows):
    table.append(rows(("a", 1), ("a", 1), ("", 2), ("whole", 3)))
    table.append(rows(("a", 4), ("", 2)))
    rows_before = count_rows(table.read())
    untouched_files = get_input_files(table.read(batch=["whole"]))
    maintenance.compact(table)
    assert count_rows(table.read()) == rows_before
    assert len(get_input_files(table.read())) == 3
    assert get_input_files(table.read(batch=["whole"])) == untouched_files


def test_compaction_is_not_published_on_data_mismatch(table, rows, monkeypatch):
    table.append(rows(("a", 1)))
    table.append(rows(("a", 2)))
    files_before = get_input_files(table.read())
    original_write = table.write
    monkeypatch.setattr(table, "write", lambda df: original_write(df.replace(2, 3)))
    with pytest.raises(RuntimeError, match="differs"):
        maintenance.compact(table)
    assert get_input_files(table.read()) == files_before


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark, rows):
    with scratch.materialized(rows(("a", 1))) as materialized_df:
        file = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        assert file.is_relative_to(
            scratch.get_checkpoint_dir(spark).removeprefix("file:")
        )
        assert count_rows(materialized_df) == {("a", 1): 1}
    assert not file.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(mock_spark)
