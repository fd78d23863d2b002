"""Check the physical plan properties that the main jobs need to scale to large tables."""

import re

import pytest

from cardloom.queries import features, loading, modelling, preparation
from tests.support import get_query_plan, count_plan_nodes, settings, table

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (preparation.calendar_transactions, 0),
        (features.approval_rate, 1),
        (features.period_profile, 2),
        (features.successive_bundle, 2),
        (features.transaction_profile, 3),
        (features.card_lifecycle, 3),
    ],
)
def test_query_has_expected_shuffle_count(spark, awkward_dir, query, shuffles):
    assert count_plan_nodes(query(spark, awkward_dir), "Exchange") == shuffles


def test_spending_features_scan_history_twice(spark, awkward_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(features.feature_set_1(spark, awkward_dir))
    assert len(re.findall("Location: .*historical_transactions", plan)) == 2
    # Totals are partially aggregated before the shuffle, and visits are hash-partitioned by value.
    assert re.search(
        r"Keys \[2\]: \[card_id#\d+, flag#\w+\]\nFunctions .*partial_bit_or", plan
    )
    assert re.search(r"hashpartitioning\(card_id#.*_lag#.*_value_0#", plan)
    assert "REPARTITION" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_query_plan(features.period_stats(spark, awkward_dir))
    assert re.search(
        r"PushedFilters: .*EqualTo\(authorized_flag,Y\).*IsNotNull\(card_id\)", plan
    )
    assert re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]) == [
        "card_id",
        "authorized_flag",
        "installments",
        "purchase_amount",
        "month_lag",
    ]


@pytest.mark.parametrize(
    "query",
    [
        features.calendar_profile,
        features.custom_aggregate,
        features.feature_set_1,
        features.merchant_profile,
        loading.validate_transaction_files,
        modelling.feature_screening,
    ],
)
def test_query_stays_distributed_and_jit_compilable(spark, awkward_dir, query):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = query(spark, awkward_dir)
        assert not re.search(
            "Python|Cartesian|NestedLoop|collect_|SinglePart", get_query_plan(result_df)
        )
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(result_df, "codegen")
        )
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_small_key_set_filters_stored_table_before_shuffle(spark, store):
    for _ in range(2):
        with store.commit() as commit:
            commit.upsert("t", spark.range(100), ["id"])
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}
    ), store.commit() as commit:
        filtered_df = commit.read("t", only=table(spark, "id bigint", (7,)))
        plan = get_query_plan(filtered_df, "simple")
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")
    assert filtered_df.count() == 1
