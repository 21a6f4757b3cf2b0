"""Tests that storage is idempotent and atomic, and that cleanup only deletes files it owns."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vitalstream.frames import collect_bounded, create_local_df
from vitalstream.storage import versioned_table
from vitalstream.storage.batch_log import BatchLog
from vitalstream.storage.partitioning import Partitioning
from vitalstream.storage.staging import create_scratch_folder, stage, staging_scope
from vitalstream.storage.versioned_table import VersionedTable

SCHEMA = "part INT, amount BIGINT"


def to_local_path(uri: str) -> Path:
    return Path(urlsplit(uri).path)


def read_sorted_rows(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.fixture
def failing_rows(spark):
    return spark.range(9).selectExpr(
        "1 AS part", "IF(id < 8, id, raise_error('lost')) AS amount"
    )


@pytest.fixture
def open_table(spark, tmp_path):
    return partial(
        VersionedTable, spark, str(tmp_path), SCHEMA, Partitioning("p", col("part"))
    )


def test_batch_log_append_is_idempotent_and_atomic(spark, tmp_path, rows, failing_rows):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA)
    assert read_sorted_rows(log) == []
    log.append(rows((1, 10)), 0)
    log.append(failing_rows, 0)
    with pytest.raises(Exception, match="lost"):
        log.append(failing_rows, 1)
    assert read_sorted_rows(log) == [(1, 10)]
    log.append(rows((1, 10)), 1)
    assert read_sorted_rows(log) == [(1, 10), (1, 10)]


def test_replace_can_empty_a_partition_and_preserves_others(open_table, rows):
    open_table().merge(rows((1, 10), (2, 20), (3, 30)))
    untouched_folders = open_table().folders(["3"])
    open_table().replace(["1", "2"], rows((2, 21), (4, 40)))
    assert read_sorted_rows(open_table()) == [(2, 21), (3, 30), (4, 40)]
    assert open_table().folders(["3"]) == untouched_folders


def test_failed_update_leaves_table_unchanged(open_table, rows, failing_rows):
    open_table().merge(rows((1, 10)), position=0)
    with pytest.raises(Exception, match="lost"):
        open_table().replace(["1"], failing_rows, position=1)
    assert (read_sorted_rows(open_table()), open_table().position) == ([(1, 10)], 0)


def add_up(rows):
    return rows.groupBy("part").agg(F.sum("amount").alias("amount"))


def test_small_updates_are_merged_on_read_until_compaction(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(versioned_table, "SMALL_PART_BYTES", 0)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, combine=add_up)
    large_batch = rows(*((key, 1) for key in range(20_000)))
    table.merge(large_batch)
    (base_folder,) = table.folders()
    for _ in range(3):
        table.merge(rows((7, 10)))
    assert table.folders()[0] == base_folder and len(table.folders()) == 2
    assert table.read(keys=rows((7, 0)).select("part")).first().amount == 31

    table.merge(large_batch)
    assert len(table.folders()) == 1
    assert read_sorted_rows(table) == [
        (key, 32 if key == 7 else 2) for key in range(20_000)
    ]


def test_small_appends_are_compacted(open_table, rows):
    table = open_table()
    for _ in range(versioned_table.PARTS_PER_COMPACTION + 1):
        table.merge(rows((1, 5)))
    assert len(table.folders()) == 2
    assert read_sorted_rows(open_table()) == [(1, 5)] * (
        versioned_table.PARTS_PER_COMPACTION + 1
    )


def test_opening_table_with_different_partitioning_raises(
    spark, tmp_path, open_table, rows
):
    open_table().merge(rows((1, 5)))
    with pytest.raises(ValueError, match="divided by p, not by q"):
        VersionedTable(spark, str(tmp_path), SCHEMA, Partitioning("q", col("amount")))


def test_cleanup_only_deletes_files_from_current_run(open_table, rows, monkeypatch):
    monkeypatch.setattr(versioned_table, "UPDATES_KEPT", 1)
    open_table().merge(rows((1, 0)))
    table = open_table()
    folders = []
    for amount in (1, 2, 3):
        folders += table.folders()
        table.replace(["1"], rows((1, amount)))
    assert [to_local_path(folder).exists() for folder in folders] == [True, False, True]
    assert not to_local_path(folders[1]).parent.exists()
    assert read_sorted_rows(open_table()) == [(1, 3)]


def test_staged_files_use_shared_folder_and_are_deleted_on_scope_exit(spark, rows):
    with staging_scope(spark):
        staged_file = to_local_path(stage(rows((1, 1))).inputFiles()[0])
        assert staged_file.exists()
        assert to_local_path(create_scratch_folder(spark)).parent in staged_file.parents
    assert not staged_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_bounded_enforces_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")
