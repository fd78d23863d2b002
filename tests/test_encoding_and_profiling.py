"""Tests for categorical encoding, numeric downcasting and profiling on small DataFrames."""

import pytest

from cardloom.operators import cleaning, encoding, level_means, narrowing, profiling
from cardloom.plans import prepared_logs
from tests.support import collect_by_key, make_transactions, rows_of, table

NAN = float("nan")


def test_one_hot_encodes_missing_and_unseen_levels_as_zeros(spark):
    train_df = table(spark, "id int, c double", (1, 2.0), (2, 1.0), (3, NAN), (4, None))
    levels = encoding.fit_levels(train_df, ["c"])
    test_df = table(spark, "id int, c double", (1, 2.0), (2, 7.0), (3, None))
    encoded_df = encoding.one_hot(test_df, levels)
    assert encoded_df.columns == ["id", "c_1", "c_2"]
    assert rows_of(encoded_df) == [(1, 0, 1), (2, 0, 0), (3, 0, 0)]


def test_indicator_names_are_unique_ignoring_case():
    levels = {"c": ["A", "A ", "A.", "A_5", "a", "店"], "c_A": [5]}
    names = [indicator.name for indicator in encoding.build_indicators(levels)]
    assert names == ["c_A", "c_A_", "c_A__3", "c_A_5", "c_a_5_5", "c__", "c_A_5_1"]


def test_sparse_encoding_handles_high_cardinality(spark, tmp_path):
    new_df = table(spark, "id bigint", [7], [7], [-1], [None])
    logs = {"history": spark.range(12_000), "new": new_df}
    assert encoding.fit_levels(logs["history"], ["id"]) == {"id": list(range(12_000))}
    report_df = prepared_logs.encode_logs_sparsely(logs, ["id"], str(tmp_path))
    assert report_df.count() == 12_000
    assert rows_of(report_df.filter("new_ones > 0")) == [("id", "7", 8, 1, 2)]
    assert rows_of(spark.read.parquet(str(tmp_path / "new"))) == [
        (0,),
        (0,),
        (8,),
        (8,),
    ]


def test_indicators_are_counted_across_column_batches(spark, tmp_path):
    new_df = table(spark, "id bigint", [499], [500], [500], [1000], [-1], [None])
    logs = {"history": spark.range(1001, numPartitions=1), "new": new_df.coalesce(1)}
    report_df = prepared_logs.encode_logs(logs, ["id"], str(tmp_path))
    expected_counts = {499: 1, 500: 2, 1000: 1}
    assert rows_of(report_df.select("level_position", "history_ones", "new_ones")) == [
        (level + 1, 1, expected_counts.get(level, 0)) for level in range(1001)
    ]


def test_incremental_log_is_prepared_with_saved_levels(spark, tmp_path):
    edge_case = {"category_3": "B", "category_2": NAN, "city_id": 127}
    history_df = make_transactions(spark, {"category_3": None}, edge_case)
    prepared_logs.prepare_logs(history_df, make_transactions(spark, {}), str(tmp_path))
    late_df = make_transactions(
        spark, {"category_3": "B", "authorized_flag": "y"}, {"category_3": "C"}
    )
    prepared_logs.prepare_incremental_log(late_df, str(tmp_path), "late")

    report_df = prepared_logs.describe_prepared(
        spark, str(tmp_path), ["history", "late"]
    )
    stats = {tuple(row[:3]): tuple(row[3:]) for row in report_df.collect()}
    assert {key[1:] for key in stats if key[2]} == {
        ("category_2", "1"),
        ("category_3", "A"),
        ("category_3", "B"),
    }
    assert stats["history", "category_3", "A"] == ("tinyint", 2, 2, 0, 1, 0.5)
    assert stats["history", "city_id", None] == ("smallint", 2, 2, 3, 127, 65)
    assert stats["late", "category_3", "A"] == ("tinyint", 2, 2, 0, 0, 0)
    assert stats["late", "authorized_flag", None] == ("tinyint", 2, 1, 1, 1, 1)
    assert stats["late", "purchase_amount", None] == ("float", 2, 2, -0.5, -0.5, -0.5)
    assert stats["late", "purchase_date", None] == (
        "timestamp_ntz",
        2,
        2,
        None,
        None,
        None,
    )


def test_target_encoding_returns_null_for_unseen_levels(spark):
    train_df = table(spark, "c string, y int", ("a", 1), ("a", 0), ("b", 0), (None, 1))
    test_df = table(spark, "c string", ("a",), ("b",), ("c",), (None,))
    assert rows_of(level_means.target_encode(test_df, train_df, ["c"], "y")) == [
        ("a", 0.5),
        ("b", 0.0),
        ("c", None),
        (None, None),
    ]


def test_leave_one_out_rates_exclude_own_label(spark):
    key_groups_df = table(
        spark, "k int, g string", (1, "m"), (1, "m"), (2, "m"), (3, "m"), (1, "solo")
    )
    for own_label in (0, 1):
        labels_df = table(spark, "k int, y int", (1, own_label), (2, 1))
        rates = collect_by_key(
            level_means.leave_one_out_rates(key_groups_df, labels_df, "k", "g", "y"),
            "k",
            "g",
        )
        assert (rates[1, "m"].rate, rates[1, "solo"].rate) == (1.0, None)
        assert rates[3, "m"].rate == (own_label + 1) / 2


def test_flags_outliers_strictly_below_threshold(spark):
    labels_df = table(
        spark, "id int, y double", (1, -30.01), (2, -30), (3, None), (4, NAN)
    )
    flagged_df = cleaning.flag_outliers(labels_df, "y", -30).drop("y")
    assert rows_of(flagged_df) == [(1, 1), (2, 0), (3, 0), (4, 0)]


@pytest.mark.parametrize(
    ("kind", "low", "high", "narrowest"),
    [
        ("bigint", -127, 126, "tinyint"),
        ("bigint", 0, 127, "smallint"),
        ("bigint", -128, 0, "smallint"),
        ("bigint", 0, 32767, "int"),
        ("bigint", 0, 2**31 - 1, "bigint"),
        ("tinyint", -128, 127, "tinyint"),
        ("double", -1e38, 1e38, "float"),
        ("double", 0, 1e39, "double"),
    ],
)
def test_downcast_requires_values_strictly_within_type_bounds(
    kind, low, high, narrowest
):
    assert narrowing.narrowest_type(kind, low, high, narrow_doubles=True) == narrowest


def test_downcast_preserves_rows_and_skips_doubles_by_default(spark):
    schema = "n bigint, x double, blank bigint, s string"
    df = table(spark, schema, (300, 0.1, None, "a"), (None, None, None, None))
    downcast_df, report_df = narrowing.downcast_numeric(df)
    assert [data_type for _, data_type in downcast_df.dtypes] == [
        "smallint",
        "double",
        "bigint",
        "string",
    ]
    assert rows_of(downcast_df) == rows_of(df)
    assert rows_of(report_df) == [
        ("blank", "bigint", "bigint", None, None, 16, 16),
        ("n", "bigint", "smallint", 300.0, 300.0, 16, 4),
        ("x", "double", "double", 0.1, 0.1, 16, 16),
    ]
    assert (
        dict(narrowing.downcast_numeric(df, narrow_doubles=True)[0].dtypes)["x"]
        == "float"
    )


def test_missing_counts_as_one_distinct_value(spark):
    df = table(spark, "s string, x double", ("a", NAN), ("a", None), (None, 2.0))
    assert rows_of(profiling.column_profile(df)) == [
        ("s", 3, 2, True, 2, None, None),
        ("x", 3, 1, True, 2, 2.0, 2.0),
    ]


def test_column_profile_handles_empty_input(spark):
    assert rows_of(profiling.column_profile(spark.range(0))) == [
        ("id", 0, 0, False, 0, None, None)
    ]


def test_levels_are_ordered_by_value_not_as_text(spark):
    df = table(spark, "n bigint", (10,), (9,), (None,), (-1,), (9,))
    frequencies_df = profiling.frequency_tables(df, ["n"]).drop("column_name")
    assert rows_of(frequencies_df) == [
        (1, "-1", 1),
        (2, "9", 2),
        (3, "10", 1),
        (4, None, 1),
    ]
