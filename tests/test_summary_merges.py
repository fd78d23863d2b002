"""Upserting summaries needs at most one sort-merge join, however many versions are stored."""

import pytest

from cardloom.operators.summaries import MergeableSummary
from cardloom.plans.incremental import upsert_summaries
from cardloom.sources.store import Commit
from tests.support import count_plan_nodes, rows_of, settings

TOTALS = MergeableSummary(["id"], {"amount": ["sum"]})


@pytest.mark.parametrize(("limit", "sorted_joins"), [("-1", 1), ("1m", 0)])
def test_sort_merge_join_count_is_constant_across_versions(
    spark, store, monkeypatch, limit, sorted_joins
):
    def spy_upsert(commit, name, df, keys):
        node_counts.append(
            (
                count_plan_nodes(df, "SortMergeJoin"),
                count_plan_nodes(df, "HashAggregate"),
            )
        )
        return upsert(commit, name, df, keys)

    upsert, node_counts = Commit.upsert, []
    monkeypatch.setattr(Commit, "upsert", spy_upsert)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        for start in range(3):
            batch_df = spark.range(start, start + 3).selectExpr("id", "1L AS amount")
            with store.commit() as commit:
                upsert_summaries(commit, "totals", TOTALS, TOTALS.of(batch_df))
    assert rows_of(store.read("totals")) == [(0, 1), (1, 2), (2, 3), (3, 2), (4, 1)]
    assert node_counts[1:] == [(sorted_joins, 0)] * 2
