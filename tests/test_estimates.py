"""Check that approximate results are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from cardloom.operators import sketches
from cardloom.operators.aggregation import aggregate_by_spec
from cardloom.operators.statistics import APPROX_NUNIQUE
from cardloom.plans.spending import MERCHANT_COLUMNS
from cardloom.queries import equivalent_sql, profiling
from tests.sql_comparison import run_sql
from tests.support import collect_by_key, rows_of, table


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def get_exact_results(query_name, data_dir):
    return run_sql(equivalent_sql(query_name), data_dir).to_pylist()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_distinct_counts_per_card(spark, large_dir):
    actual = collect_by_key(profiling.approx_card_nunique(spark, large_dir), "card_id")
    profiles = get_exact_results("transaction_profile", large_dir)
    cards = [row for row in profiles if row["segment"] == "authorized"]
    assert len(actual) == len(cards)
    for card in cards:
        estimates = actual[card["card_id"]]
        assert estimates.transactions_count == card["transactions_count"]
        for column in MERCHANT_COLUMNS:
            assert estimates[f"{column}_nunique"] == approx_count(
                card[f"{column}_nunique"]
            )


def test_estimates_ignore_duplicates_order_and_partitioning(spark):
    group_key = (
        F.when(F.col("id") < 10, "few")
        .when(F.col("id") < 1000, "some")
        .otherwise("many")
    )
    df = spark.range(100_000, numPartitions=1).withColumn("key", group_key)
    spec = {"id": [APPROX_NUNIQUE]}
    baseline = rows_of(aggregate_by_spec(df, ["key"], spec))
    assert baseline == [
        ("few", 10),
        ("many", approx_count(99_000)),
        ("some", approx_count(990)),
    ]
    for variant_df in (
        df.union(df).repartition(7),
        df.sortWithinPartitions(F.desc("id")),
    ):
        assert (
            rows_of(aggregate_by_spec(variant_df.checkpoint(), ["key"], spec))
            == baseline
        )


def test_distinct_count_includes_empty_string_and_excludes_null(spark):
    df = table(spark, "key int, s string", (1, ""), (2, None))
    assert rows_of(aggregate_by_spec(df, ["key"], {"s": [APPROX_NUNIQUE]})) == [
        (1, 1),
        (2, 0),
    ]


def test_column_cardinality(spark, large_dir):
    actual = collect_by_key(
        profiling.approx_column_cardinality(spark, large_dir), "log_name", "column_name"
    )
    columns = get_exact_results("log_column_profile", large_dir)
    assert len(actual) == len(columns)
    for column in columns:
        expected = (
            column["non_null_count"],
            column["has_null"],
            approx_count(column["cardinality"]),
        )
        assert actual[column["log_name"], column["column_name"]][2:] == expected


@pytest.mark.parametrize(
    ("key", "statement"),
    [("card_id", "card_value_counts"), ("merchant_id", "merchant_value_counts")],
)
def test_frequent_keys(spark, large_dir, key, statement):
    counts = {
        row[key]: row["row_count"]
        for row in get_exact_results(statement, large_dir)
        if row[key]
    }
    total = sum(counts.values())
    frequent_df = profiling.approx_frequent_keys(spark, large_dir).filter(
        F.col("column_name") == key
    )
    actual = collect_by_key(frequent_df, "value_text")
    assert actual.keys() >= {
        value for value, count in counts.items() if count >= 0.005 * total
    }
    assert actual
    for value, row in actual.items():
        assert counts[value] >= 0.004 * total
        assert row.estimated_count == pytest.approx(counts[value], abs=0.001 * total)
        assert row.total_count == total


def test_frequent_value_is_not_evicted_by_later_rare_values(spark):
    df = spark.range(200_000, numPartitions=2).select(
        F.greatest("id", F.lit(999)).alias("key")
    )
    (actual,) = sketches.frequent_values(df, ["key"], 0.005, 0.001).collect()
    assert actual[1:] == ("999", pytest.approx(1000, abs=200), 200_000)


def test_subsector_reach(spark, large_dir):
    reach_df = profiling.approx_subsector_reach(spark, large_dir)
    actual = collect_by_key(reach_df, "subsector_id", "month_start")
    exact_rows = get_exact_results("subsector_reach", large_dir)
    assert len(actual) == len(exact_rows)
    for row in exact_rows:
        subsector, month, row_count, cards, cards_to_date = row.values()
        assert actual[subsector, month][2:] == (
            row_count,
            approx_count(cards),
            approx_count(cards_to_date),
        )


def test_feature_percentiles(spark, large_dir):
    actual = collect_by_key(
        profiling.approx_feature_quantiles(spark, large_dir), "feature", "percent"
    )
    cards = get_exact_results("heavy_tailed_features", large_dir)
    assert len(actual) == 4 * 99
    for feature in cards[0]:
        values = sorted(card[feature] for card in cards if card[feature] is not None)
        quantiles = [actual[feature, percent].cut_value for percent in range(1, 100)]
        assert actual[feature, 1].card_count == len(values)
        assert quantiles == sorted(quantiles)
        assert set(quantiles) <= set(values)
        for percent, quantile in enumerate(quantiles, start=1):
            assert (
                bisect_left(values, quantile)
                <= (percent / 100 + 0.005) * len(values) + 1
            )
            assert (
                bisect_right(values, quantile)
                >= (percent / 100 - 0.005) * len(values) - 1
            )


def test_all_nan_column_has_null_percentiles(spark):
    result_df = sketches.approx_percentiles(
        table(spark, "x double", (float("nan"),)), ["x"]
    )
    assert rows_of(result_df) == [("x", percent, 0, None) for percent in range(1, 100)]
