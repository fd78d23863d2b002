"""Tests for intermediate result storage and recovery from lost executor data."""

from types import SimpleNamespace

import pytest

from cardloom import workspace
from cardloom.concurrency import map_concurrently
from cardloom.queries import features, preparation
from tests.sql_comparison import assert_same_rows
from tests.support import get_file_mtimes, list_work_folders


def test_work_folders_and_checkpoints_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_file_mtimes(checkpoint_dir)
    checkpointed_df = workspace.checkpoint(spark.range(3))
    assert get_file_mtimes(checkpoint_dir).keys() - mtimes_before.keys()
    assert checkpointed_df.count() == 3
    assert workspace.new_work_folder(spark, "trial").startswith(
        f"{checkpoint_dir}/trial-"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query", [features.custom_aggregate, preparation.merchant_target_encode]
)
def test_recomputed_results_match_after_shuffle_output_loss(spark, awkward_dir, query):
    result_df = query(spark, awkward_dir)
    expected = result_df.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.toArrow(), expected)


def test_scratch_removes_only_folders_created_in_its_scope(spark):
    outer_df = workspace.materialize_as_parquet(spark.range(3), "kept")
    folders_before = list_work_folders(spark)
    with pytest.raises(InterruptedError), workspace.scratch(spark):
        map_concurrently(
            spark,
            lambda prefix: workspace.materialize_as_parquet(outer_df, prefix),
            ["first", "second"],
        )
        assert len(list_work_folders(spark) - folders_before) == 2
        raise InterruptedError
    assert list_work_folders(spark) == folders_before
    assert workspace.materialize_as_parquet(outer_df, "later").count() == 3


def test_cluster_without_checkpoint_dir_raises():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "features")
    results = map_concurrently(
        spark, lambda n: (n, sc.getLocalProperty("team")), range(12)
    )
    assert results == [(n, "features") for n in range(12)]
