"""Tests for scratch tables, commit logs and snapshot table updates."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.session import apply_defaults
from hazecast.sources.commits import CommitLog
from hazecast.sources.files import Folder
from hazecast.sources.snapshots import SnapshotTable
from hazecast.sources.storage import (
    materialize,
    drop_scratch_tables,
    get_shared_folder,
    store_table,
)
from tests.comparing import collect_sorted_rows, settings


@pytest.fixture
def numbers(spark, folder):
    table = SnapshotTable(folder, "id bigint", part=F.floor(F.col("id") / 10))
    assert not table.exists() and table.read().isEmpty()
    table.create(spark.range(0, 30, 5))
    return table


def ids(table):
    return [row_id for (row_id,) in collect_sorted_rows(table.read())]


def test_merge_rewrites_only_affected_partitions(spark, numbers):
    files_before = set(numbers.read().inputFiles())
    numbers.merge(
        spark.range(5, 20), lambda target_df, source_df: target_df.subtract(source_df)
    )
    assert ids(numbers) == [0, 20, 25]
    assert [
        "part=2" in path for path in files_before & set(numbers.read().inputFiles())
    ] == [True]
    assert [path[-6:] for path in numbers.unused_folders()] == ["part=0", "part=1"]


def test_append_compacts_only_fragmented_partitions(spark, numbers):
    table = replace(numbers, max_folders=2)
    table.append(spark.range(0, 20, 10), DataFrame.distinct)
    assert ids(table) == [0, 0, 5, 10, 10, 15, 20, 25]
    table.append(spark.range(1), DataFrame.distinct)
    assert ids(table) == [0, 5, 10, 10, 15, 20, 25]


def test_only_scratch_tables_can_be_dropped(spark, folder):
    scratch_df = materialize(spark.range(3), "scratch")
    permanent_df = store_table(spark.range(3), folder, "a")
    [file, *_] = scratch_df.inputFiles()
    drop_scratch_tables(scratch_df)
    assert not Folder(spark, file).exists()
    with pytest.raises(KeyError):
        drop_scratch_tables(permanent_df)


def test_extend_does_not_rewrite_existing_files(spark, numbers):
    files_before = set(numbers.read().inputFiles())
    for _ in range(2):
        numbers.extend(
            spark.range(4, 7),
            lambda target_df, source_df: source_df.subtract(target_df),
        )
    assert ids(numbers) == [0, 4, 5, 6, 10, 15, 20, 25]
    assert files_before < set(numbers.read().inputFiles())


def test_extend_compacts_partition_exceeding_max_folders(spark, numbers):
    for row_id in (1, 2):
        replace(numbers, max_folders=2).extend(
            spark.range(row_id, row_id + 1), lambda _, source_df: source_df
        )
    assert ids(numbers) == [0, 1, 2, 5, 10, 15, 20, 25]
    assert len(numbers.read().inputFiles()) == 3


def test_finds_latest_commit_for_any_log_length(folder):
    log = CommitLog(folder)
    for length in range(20):
        assert log.latest_number() == length
        log.commit({}, after=length)


def test_failed_merge_leaves_table_unchanged(spark, numbers):
    with pytest.raises(Exception, match="stopped"):
        numbers.merge(
            spark.range(30),
            lambda _, source_df: source_df.filter(F.raise_error("stopped").isNull()),
        )
    assert ids(numbers) == [0, 5, 10, 15, 20, 25]


def test_second_commit_fails_on_concurrent_write(spark, numbers):
    def merge_with_concurrent_write(target_df, source_df):
        numbers.extend(spark.range(7, 8), lambda _, concurrent_df: concurrent_df)
        return target_df.union(source_df)

    with pytest.raises(FileExistsError):
        numbers.merge(spark.range(1, 2), merge_with_concurrent_write)
    assert ids(numbers) == [0, 5, 7, 10, 15, 20, 25]


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_apply_defaults_preserves_existing_session_config(spark):
    with settings(spark, {"spark.sql.files.openCostInBytes": "1m"}):
        apply_defaults(spark)
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "1m"
