"""Tests that scratch storage uses the cluster's configured directory and that jobs clean up only their own folders."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from aneroid.scratch import materialize, scratch_folder, scratch_scope, shared_folder
from tests.support import get_physical_plan, collect_sorted_rows


def fake_cluster_session(conf):
    """Return a mock SparkSession for a YARN cluster."""
    return Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def test_shared_folder_uses_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_cluster_session({}))


def test_materialized_rows_are_read_from_the_shared_folder(spark):
    df = materialize(spark.range(3))
    assert "Range" not in get_physical_plan(df)
    assert all(
        local_path(path).is_relative_to(local_path(shared_folder(spark)))
        for path in df.inputFiles()
    )
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]


def test_bucketing_avoids_join_shuffle_and_leaves_no_catalog_entry(
    spark, as_for_large_data
):
    tables_before = spark.catalog.listTables()
    left_df, right_df, empty_df = (
        materialize(spark.range(size), buckets=(4, "id")) for size in (9, 3, 0)
    )
    assert spark.catalog.listTables() == tables_before
    assert "Exchange" not in get_physical_plan(left_df.join(right_df, "id"))
    assert collect_sorted_rows(left_df.join(right_df, "id")) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(left_df.join(empty_df, "id")) == []


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    before = scratch_folder(spark, "test")
    with scratch_scope():
        inside = scratch_folder(spark, "test")
        assert local_path(inside).exists()
    after = scratch_folder(spark, "test")
    assert [local_path(folder).exists() for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]
