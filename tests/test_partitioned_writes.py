"""Check that partitioned writes do not buffer each task's rows in a sort."""

import pytest

from cardloom.plans import purchases
from cardloom.streaming import jobs, replay
from tests.support import make_transactions, rows_of


@pytest.fixture
def write_plans(spark):
    """Return a function that lists the physical plans of file writes run since the test started."""

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    def get_write_plans():
        plans = (
            run.physicalPlanDescription()
            for run in list_executions()
            if run.executionId() > last_id
        )
        return [plan for plan in plans if "WriteFiles" in plan]

    last_id = max((run.executionId() for run in list_executions()), default=-1)
    return get_write_plans


def test_segments_are_written_without_sorting(spark, tmp_path, write_plans):
    history_df = make_transactions(spark, {}, {"authorized_flag": "N"}, {}).coalesce(1)
    conf_before = spark.conf.getAll
    segments_df = purchases.write_segments(
        history_df, make_transactions(spark, {}), str(tmp_path / "segments")
    )
    (plan,) = write_plans()
    assert "Sort" not in plan
    segment_counts = rows_of(segments_df.groupBy("segment").count())
    assert segment_counts == [("authorized", 2), ("declined", 1), ("new", 1)]
    assert spark.conf.getAll == conf_before


def test_deliveries_are_written_without_sorting(spark, tmp_path, write_plans):
    df = make_transactions(spark, *({"city_id": city} for city in range(20)))
    path = str(tmp_path / "cleaned")
    deliveries_df = replay.assign_scattered_deliveries(df.coalesce(1), 3)
    replay.replay_table(
        deliveries_df, lambda stream: jobs.clean_transactions(stream, path), 2
    )
    assert "Sort" not in write_plans()[0]
    assert rows_of(spark.read.parquet(path).select("city_id")) == rows_of(
        df.select("city_id")
    )
