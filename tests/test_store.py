"""Tests for store commits and incremental feature updates from late-arriving data."""

from datetime import datetime
from pathlib import Path

import pytest

from cardloom.operators.stacking import union_all
from cardloom.plans import incremental
from cardloom.plans.incremental import CardFeatureTable, MonthlyStatsTable
from cardloom.sources import store as stores
from cardloom.sources.store import Commit, Store
from tests.support import (
    collect_by_key,
    get_file_mtimes,
    make_transactions,
    count_plan_nodes,
    rows_of,
    table,
)

FIRST = datetime(2018, 3, 11, 2, 30)
SECOND = datetime(2018, 3, 18, 6, 0, 0, 500)


def make_key_value_df(spark, *rows):
    return table(spark, "key int, value string", *rows)


def test_failed_commit_is_rolled_back(spark, store):
    with store.commit() as commit:
        commit.append("a", make_key_value_df(spark, (1, "old")))
        commit.note("mood", "calm")
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.replace("a", make_key_value_df(spark, (2, "new")))
        commit.append("b", make_key_value_df(spark, (2, "new")))
        commit.note("mood", "rushed")
        raise InterruptedError

    reopened = Store(spark, store.folder)
    assert rows_of(reopened.read("a")) == [(1, "old")]
    assert not reopened.has_table("b")
    assert reopened.note("mood") == "calm"


def test_commit_file_size_is_bounded(spark, store):
    for batch in range(100):
        with store.commit() as commit:
            commit.append("t", spark.range(batch, batch + 1, numPartitions=1))
    assert rows_of(store.read("t")) == list(zip(range(100)))
    assert (
        max(path.stat().st_size for path in Path(store.folder).rglob("*.json")) < 1000
    )
    assert len(list(Path(store.folder, "t").iterdir())) <= 2 * stores.MAX_FOLDERS


def test_find_existing_rows_avoids_shuffle_for_large_batches(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(incremental, "PROBE_BYTES", 1000)
    existing_df = make_key_value_df(
        spark, (None, "a"), *((key, "a") for key in range(0, 1000, 2))
    )
    incoming_df = make_key_value_df(
        spark, (None, "a"), (0, "b"), *((key, "a") for key in range(90))
    )
    chunks = incremental.find_existing_rows(existing_df, incoming_df)
    assert len(chunks) > 2
    assert not any(count_plan_nodes(chunk, "Exchange") for chunk in chunks)
    assert rows_of(union_all(chunks)) == [
        *((key, "a") for key in range(0, 90, 2)),
        (None, "a"),
    ]


def test_upserts_are_compacted_without_rewriting_large_base_table(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_FOLDERS", 2)
    with Store(spark, store.folder).commit() as commit:
        commit.upsert(
            "t",
            make_key_value_df(spark, *((key, f"old {key}") for key in range(3000))),
            ["key"],
        )
    base_mtimes = get_file_mtimes(Path(store.folder, "t"))
    for step in range(1, 6):
        with store.commit() as commit:
            commit.upsert(
                "t",
                make_key_value_df(spark, (0, f"step {step}"), (-step, "inserted")),
                ["key"],
            )

    rows_by_key = collect_by_key(store.read("t"), "key")
    assert len(rows_by_key) == 3005
    assert [rows_by_key[key].value for key in (0, 1, -1)] == [
        "step 5",
        "old 1",
        "inserted",
    ]
    assert base_mtimes.items() <= get_file_mtimes(Path(store.folder, "t")).items()
    assert len(list(Path(store.folder, "t").iterdir())) == 3


@pytest.fixture
def history(spark):
    return make_transactions(spark, {"purchase_amount": 1.0}, {"card_id": "C_quiet"})


@pytest.fixture
def late(spark):
    return make_transactions(
        spark,
        {"received_at": FIRST, "purchase_amount": 2.0},
        {"received_at": SECOND, "purchase_amount": 3.0, "merchant_id": None},
        {"received_at": SECOND, "card_id": "C_new"},
        {"received_at": SECOND, "card_id": "C_quiet", "authorized_flag": "N"},
    )


def test_card_features_resume_after_crash_without_double_counting(
    spark, store, history, late, monkeypatch
):
    def crash(*_):
        raise InterruptedError

    features = CardFeatureTable(store)
    features.load_history(history)
    features.apply_deliveries(late.filter("day(received_at) = 11"))
    rows_before_crash = rows_of(features.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Commit, "upsert", crash)
        features.apply_deliveries(late)

    restarted = CardFeatureTable(Store(spark, store.folder))
    assert rows_of(restarted.read()) == rows_before_crash
    restarted.load_history(history)
    restarted.apply_deliveries(late)
    mtimes_before_replay = get_file_mtimes(store.folder)
    restarted.apply_deliveries(late)

    assert get_file_mtimes(store.folder) == mtimes_before_replay
    assert rows_of(restarted.read().drop("purchase_date_min", "purchase_date_max")) == [
        ("C_1", 3, 2, 6.0, 2.0, 1.0, SECOND),
        ("C_new", 1, 1, -0.5, -0.5, None, SECOND),
        ("C_quiet", 1, 1, -0.5, -0.5, None, None),
    ]


def test_monthly_stats_merge_only_new_batches(store, history, late):
    monthly_stats = MonthlyStatsTable(store)
    with pytest.raises(ValueError, match="history has not been loaded"):
        monthly_stats.apply_deliveries(late)
    monthly_stats.load_history(history)
    for incoming_df in (late.filter("day(received_at) = 11"), late, late):
        monthly_stats.apply_deliveries(incoming_df)
    rows_by_card = collect_by_key(monthly_stats.read(), "card_id")
    assert rows_by_card["C_1"][1:8] == (-2, 3, 6.0, 2.0, 1.0, 3.0, 1.0)
    assert rows_by_card.keys() == {"C_1", "C_new", "C_quiet"}
