"""Check jobs against hand-computed results on small synthetic inputs, and verify stored output."""

from datetime import datetime

import pytest

from cardloom import schemas
from cardloom.queries import features, loading, preparation, profiling
from tests.support import collect_by_key, make_transactions, rows_of, table

EVENTS_SCHEMA = "user_id bigint, ts timestamp_ntz, event_type string, value double"
SATURDAY = datetime(2018, 1, 6, 23)
MONDAY = datetime(2018, 1, 8, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the input tables and return their directory.

    C_1 is in both transaction tables and C_3 in neither.
    C_2 is in both card tables and C_9 in neither.
    """
    tables = {
        "train_cards": table(
            spark,
            schemas.TRAIN_CARDS.simpleString(),
            ("C_1", "2018-01", 1, 1, 0, -33.0),
            ("C_2", "soon", 1, 2, 0, 1.0),
        ),
        "test_cards": table(
            spark,
            schemas.TEST_CARDS.simpleString(),
            ("C_2", "2017-07", 1, 3, 0),
            ("C_3", None, None, 1, 0),
        ),
        "historical_transactions": make_transactions(
            spark,
            {"purchase_date": SATURDAY, "purchase_amount": 1.0, "month_lag": 0},
            {"purchase_date": MONDAY, "purchase_amount": 3.0, "authorized_flag": "N"},
            {"card_id": "C_2", "purchase_amount": 8.0},
            {"card_id": None, "category_3": "B", "purchase_amount": 0.0},
        ),
        "new_merchant_transactions": make_transactions(
            spark, {"purchase_date": datetime(2018, 2, 1, 1)}, {"card_id": "C_9"}
        ),
        "events": table(
            spark,
            EVENTS_SCHEMA,
            (1, SATURDAY, "view", 1.0),
            (1, SATURDAY, "view", 3.0),
            (1, MONDAY, "buy", 8.0),
            (1, None, None, float("nan")),
            (None, MONDAY, "buy", 5.0),
        ),
    }
    path = tmp_path_factory.mktemp("worked")
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_card_key_audit(spark, folder):
    assert rows_of(profiling.card_key_audit(spark, folder)) == [
        (False, False, False, True, 1, 0, 1, 0, "C_9"),
        (False, True, False, False, 1, 0, 0, 0, "C_3"),
        (True, False, True, True, 1, 2, 1, 2, "C_1"),
        (True, True, True, False, 1, 1, 0, 1, "C_2"),
    ]


def test_train_test_shift(spark, folder):
    assert rows_of(profiling.train_test_shift(spark, folder)) == [
        ("active_months", 0, 0, 1, 0.0, 0.5, 0.5),
        ("active_months", 1, 1, 1, 0.5, 0.5, 0.5),
        ("active_months", 2, 1, 0, 0.5, 0.0, 0.5),
        ("feature_1", 1, 2, 1, 1.0, 0.5, 0.5),
        ("feature_1", None, 0, 1, 0.0, 0.5, 0.5),
        ("feature_2", 1, 1, 1, 0.5, 0.5, 0.5),
        ("feature_2", 2, 1, 0, 0.5, 0.0, 0.5),
        ("feature_2", 3, 0, 1, 0.0, 0.5, 0.5),
        ("feature_3", 0, 2, 2, 1.0, 1.0, 0.0),
    ]


def test_event_user_profile(spark, folder):
    (profile,) = rows_of(features.event_user_profile(spark, folder))
    counts = (1, 4, 2, 2, 0.5)
    value_stats = (12, 4, 8, 1, 13**0.5)
    assert profile == pytest.approx(
        (*counts, *value_stats, 26 * 3600, 1.5, 0.5**0.5, 5, 18**0.5)
    )


def test_card_lifecycle(spark, folder):
    nulls = (None,) * 5
    assert rows_of(features.card_lifecycle(spark, folder)) == [
        ("test", "C_2", 1, -30, 0, 0.0, 244, *nulls, None, None),
        ("test", "C_3", *nulls, *nulls, None, None),
        ("train", "C_1", 2, 5, 1, 0.5, 23, 1, 31, 0, 0.0, -1, 3, 3.5),
        ("train", "C_2", 1, None, 0, 0.0, 244, *nulls, None, None),
    ]


def test_feature_set_2(spark, folder):
    rows_by_key = collect_by_key(
        features.feature_set_2(spark, folder), "card_set", "card_id"
    )
    expected = {
        "feature_1": 0.5,
        "feature_2": 1.0,
        "elapsed_time": 31,
        "dayofweek": 0,
        "weekofyear": 1,
        "hist_hour_nunique": 2,
        "hist_weekofyear_nunique": 2,
        "hist_month_nunique": 1,
        "hist_purchase_amount_var": 2.0,
        "hist_purchase_date_min": 1_515_279_600,
        "hist_month_diff_mean": -1.0,
        "hist_authorized_flag_mean": 0.5,
        "hist_weekend_sum": 1,
        "hist_category_2_mean_mean": 3.0,
        "hist_category_3_mean_mean": 4.0,
        "new_hist_purchase_amount_var": None,
        "purchase_amount_total": 3.5,
    }
    assert {name: rows_by_key["train", "C_1"][name] for name in expected} == expected
    assert rows_by_key["test", "C_2"].feature_2 is None


def test_downcast_transactions_are_stored_with_reported_types(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(preparation, "new_work_folder", lambda *_: str(tmp_path))
    report = preparation.downcast_numeric(spark, folder).filter("log_name = 'history'")
    stored_df = spark.read.parquet(str(tmp_path / "history"))
    assert set(rows_of(report.select("column_name", "new_type"))) < set(
        stored_df.dtypes
    )
    assert rows_of(stored_df) == rows_of(spark.read.parquet(f"{folder}/historical_*"))


def test_csv_tables_are_stored_with_inferred_schema(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(loading, "new_work_folder", lambda *_: str(tmp_path))
    for col_info in loading.infer_csv_schema(spark, awkward_dir).collect():
        stored_df = spark.read.parquet(str(tmp_path / col_info.feature_table))
        values = [row[col_info.column_name] for row in stored_df.collect()]
        assert stored_df.dtypes[col_info.column_position - 1] == (
            col_info.column_name,
            col_info.inferred_type,
        )
        assert (len(values), values.count(None)) == (
            col_info.row_count,
            col_info.missing_count,
        )


def test_write_feature_tables_reports_card_count_per_table(spark, folder):
    assert rows_of(loading.write_feature_tables(spark, folder)) == [
        ("additional_fields", 1, 16, 2),
        ("auth_mean", 1, 1, 2),
        ("authorized", 1, 48, 2),
        ("final_group", 1, 26, 2),
        ("history", 1, 48, 1),
        ("new", 1, 48, 2),
    ]


def test_prepare_logs_preserves_row_counts(spark, inputs):
    report = preparation.prepare_logs(spark, inputs.folder)
    logs = {**inputs.logs(), "late": inputs.late()}
    counts = report.select("log_name", "row_count").distinct()
    assert dict(rows_of(counts)) == {name: df.count() for name, df in logs.items()}
