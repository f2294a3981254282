from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from quadrant.queries import words
from quadrant.sources import versioned
from quadrant.sources.tables import create_local_dataframe
from quadrant.sources.versioned import VersionedTable, find_unused_folders
from quadrant.sources.workspace import (
    CHECKPOINT_SETTING,
    output_path,
    scratch_path,
    shared_folder,
    stored,
    temporary_path,
)
from tests.compare import assert_matches_sql, assert_rows_equal

SCHEMA = "key string, n bigint"


def test_upserts_rows_and_skips_duplicate_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, SCHEMA, keys=["key"])
    table.write(create_local_dataframe(spark, [("a", 1), (None, 1)], SCHEMA), version=0)
    table.write(create_local_dataframe(spark, [(None, 2), ("b", 2)], SCHEMA), version=1)
    table.write(create_local_dataframe(spark, [("a", 9)], SCHEMA), version=1)
    assert_rows_equal(table.read(), [("a", 1), (None, 2), ("b", 2)])
    assert_rows_equal(table.read(before=1), [("a", 1), (None, 1)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, SCHEMA)
    df = spark.range(4).selectExpr("'a' AS key", "id AS n")
    table.write(df.where("n = 0"), version=0)
    with pytest.raises(Exception, match="simulated"):
        table.write(
            df.withColumn("n", F.expr("if(n < 3, n, raise_error('simulated'))")), 1
        )
    assert_rows_equal(table.read(), [("a", 0)])
    table.write(df.where("n = 1"), table.next_version())
    assert_rows_equal(table.read(), [("a", 0), ("a", 1)])


@pytest.mark.parametrize("keys", [["key"], []])
def test_small_writes_are_compacted(spark, tmp_path, monkeypatch, keys):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 2)
    monkeypatch.setattr(versioned, "READABLE_VERSIONS", 1)
    table = VersionedTable(spark, tmp_path, SCHEMA, keys)
    rows = [("abc"[version % 3], version) for version in range(8)]
    for version, row in enumerate(rows):
        table.write(create_local_dataframe(spark, [row], SCHEMA), version)
    assert_rows_equal(table.read(), dict(rows).items() if keys else rows)
    assert len(list(tmp_path.glob("data/*"))) <= 4


def test_finds_orphaned_folders_from_previous_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 2)
    monkeypatch.setattr(versioned, "READABLE_VERSIONS", 1)
    for version in range(0, 10, 2):
        table = VersionedTable(spark, tmp_path, SCHEMA, ["key"])
        table.write(create_local_dataframe(spark, [("a", version)], SCHEMA), version)
    (tmp_path / "data/9-being-written").mkdir()
    unused_folders = set(map(Path, find_unused_folders(spark, str(tmp_path))))
    active_folders = {
        Path(file.removeprefix("file:")).parent for file in table.read().inputFiles()
    }
    assert set(tmp_path.glob("data/*")) - unused_folders == {
        *active_folders,
        tmp_path / "data/9-being-written",
    }
    assert_rows_equal(table.read(before=8), [("a", 6)])


def test_output_path_is_outside_scratch_folder(spark):
    scratch_folder = scratch_path(spark, "test").rpartition("/")[0]
    assert not output_path(spark, "test").startswith(scratch_folder)


def test_temporary_path_is_under_shared_folder_and_deleted_on_exit(spark):
    with temporary_path(spark, "test") as path:
        assert path.startswith(shared_folder(spark))
        assert stored(spark.range(3), path).count() == 3
    assert not Path(path.removeprefix("file:")).exists()


def test_result_survives_loss_of_shuffle_files_and_cache(spark, odd_tables):
    result_df = words.sorted_word_counts(spark, odd_tables)
    result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_matches_sql(result_df, words.NUMBERED_COUNTS_SQL, odd_tables)


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    assert (
        shared_folder(make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///all"}))
        == "hdfs:///all"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_fake_cluster_session({}))
