"""Tests for aggregations against hand-computed values and brute-force results on random rows."""

import math
import random
import statistics as brute
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cardloom.operators import two_level
from cardloom.operators.aggregation import aggregate_by_spec, group_moments
from cardloom.operators.backfill import aggregate_as_of
from cardloom.operators.statistics import (
    FLAG_STD,
    SMALL_NUNIQUE,
    DerivedStatistic,
    DistinctCount,
    most_frequent,
    quantile,
)
from cardloom.operators.summaries import MergeableSummary
from tests.support import collect_by_key, rows_of, table

NAN = float("nan")


def test_missing_values_are_skipped_and_null_keys_dropped(spark):
    df = table(
        spark,
        "key string, x double",
        ("none", None),
        ("none", NAN),
        ("one", 5.0),
        ("one", NAN),
        ("two", 1.0),
        ("two", 3.0),
        (None, 9.0),
    )
    assert rows_of(group_moments(df, ["key"], ["x"])) == [
        ("none", 0, 0.0, None, None, None, None, None),
        ("one", 1, 5.0, 5.0, 5.0, 5.0, None, None),
        ("two", 2, 4.0, 2.0, 1.0, 3.0, math.sqrt(2), 2.0),
    ]


def test_custom_statistics_use_caller_provided_names(spark):
    def refunds(amount):
        return F.count_if(amount < 0)

    per_value = DerivedStatistic("per_value", "{ptp} / {nunique}")
    df = table(
        spark, "`the key` int, `net.amount` int", (1, -1), (1, -1), (1, 4), (1, None)
    )
    result = aggregate_by_spec(
        df, ["the key"], {"net.amount": [refunds, "size", per_value]}, "n"
    )
    assert result.first().asDict() == {
        "the key": 1,
        "n": 4,
        "net.amount_refunds": 2,
        "net.amount_size": 4,
        "net.amount_per_value": 2.5,
    }


@pytest.mark.parametrize(
    ("spec", "message"),
    [
        ({"x": ["average"]}, "unknown statistic"),
        ({"x": ["min", "min"]}, "clash"),
        ({}, "at least"),
    ],
)
def test_invalid_specs_are_rejected(spark, spec, message):
    with pytest.raises(ValueError, match=message):
        aggregate_by_spec(table(spark, "key int, x int", (1, 1)), ["key"], spec)


@pytest.mark.usefixtures("as_if_large")
def test_statistics_with_skewed_key_match_brute_force(spark):
    rng = random.Random(1)
    keys = [0] * 1500 + [rng.randrange(1, 200) for _ in range(900)]
    codes = [None, 2**63 - 1, -(2**63), *range(-70, 200)]
    rows = [
        (k, rng.choice(codes), rng.randrange(64), rng.choice([0, 1, None]))
        for k in keys
    ]
    spec = {
        "code": [DistinctCount(usual=range(-1, 100)), DistinctCount("plain")],
        "small": [
            SMALL_NUNIQUE,
            quantile(0.5, "median"),
            quantile(1, "top"),
            most_frequent("mode"),
        ],
        "flag": [FLAG_STD],
    }
    df = table(spark, "key int, code bigint, small int, flag bigint", *rows)
    result = collect_by_key(aggregate_by_spec(df, ["key"], spec), "key")

    assert result.keys() == set(keys)
    for key, actual in result.items():
        columns = zip(*(row[1:] for row in rows if row[0] == key), strict=True)
        code, small, flag = ([v for v in column if v is not None] for column in columns)
        assert actual.code_nunique == actual.code_plain == len(set(code))
        assert actual.small_nunique == len(set(small))
        assert (actual.small_median, actual.small_top) == (
            brute.median(small),
            max(small),
        )
        assert actual.small_mode == min(brute.multimode(small))
        assert actual.flag_std == (
            pytest.approx(brute.stdev(flag)) if len(flag) > 1 else None
        )


def test_period_profile_weights_periods_equally(spark):
    df = table(
        spark,
        "k int, lag int, x double",
        *[(1, -2, 1.0)] * 3,
        (1, 0, 5.0),
        (1, None, 9)
    )
    actual = two_level.period_profile(
        two_level.period_stats(df, "k", "lag", ["x"]), "k"
    ).first()
    assert (actual.lag_mean, actual.x_mean_mean) == (-1, 3)
    assert (actual.x_std_mean, actual.x_std_std) == (0, None)


def test_group_means_are_unweighted(spark):
    df = table(
        spark,
        "key int, g string, x double",
        (1, "a", 1.0),
        (1, "a", 3.0),
        (1, "b", 10.0),
    )
    expected = [(1, 6.0, 2.0, 10.0, math.sqrt(32))]
    assert rows_of(two_level.successive_aggregates(df, "key", "g", "x")) == expected
    assert (
        rows_of(two_level.multi_successive_aggregates(df, "key", [("g", "x")]))
        == expected
    )


def test_summary_merge_is_numerically_stable(spark):
    old_rows = [(1, 1e9 + 1), (1, 1e9 + 2), (2, None), (3, 7.0), (5, 0.0)]
    new_rows = [(1, 1e9 + 3), (2, 4.0), (3, None), (4, 1.0)]
    summary = MergeableSummary(["key"], {"x": ["size", "count", "mean", "min", "std"]})
    stored_df, new_df = (
        summary.of(table(spark, "key int, x double", *rows))
        for rows in (old_rows, new_rows)
    )
    assert rows_of(
        summary.merge(stored_df, new_df).select("key", *summary.finished())
    ) == [
        (1, 3, 3, 1e9 + 2, 1e9 + 1, 1.0),
        (2, 2, 1, 4.0, 4.0, None),
        (3, 2, 1, 7.0, 7.0, None),
        (4, 1, 1, 1.0, 1.0, None),
    ]


def test_summary_rejects_non_mergeable_statistics():
    with pytest.raises(ValueError, match="nunique"):
        MergeableSummary(["key"], {"x": ["nunique"]})


def test_as_of_aggregates_match_brute_force(spark):
    rng = random.Random(2)
    cutoffs = [date(2017, month, 1) for month in (2, 3, 6, 7)]
    timestamps = [
        None,
        *(datetime(2017, month, day) for month in range(1, 9) for day in (1, 15)),
    ]
    amounts = [None, 1e6, 1e6 + 0.25, 1e6 + 3]
    rows = [
        (rng.randrange(40), rng.choice(timestamps), rng.choice(amounts))
        for _ in range(200)
    ]
    prior_amounts = defaultdict(list)
    for key, timestamp, amount in rows:
        for cutoff in cutoffs:
            if timestamp and timestamp.date() < cutoff:
                prior_amounts[cutoff, key].append(amount)

    df = table(spark, "key int, time timestamp_ntz, x double", *rows)
    as_of_df = aggregate_as_of(
        df, "key", "time", cutoffs, {"x": ["size", "var", "max"]}, ["x"]
    )
    result = collect_by_key(as_of_df, "as_of", "key")

    assert result.keys() == prior_amounts.keys()
    for group_key, actual in result.items():
        non_null = [amount for amount in prior_amounts[group_key] if amount is not None]
        assert (actual.x_size, actual.x_nunique) == (
            len(prior_amounts[group_key]),
            len(Counter(non_null)),
        )
        assert actual.x_max == max(non_null, default=None)
        variance = (
            pytest.approx(brute.variance(non_null), abs=1e-8)
            if len(non_null) > 1
            else None
        )
        assert actual.x_var == variance
