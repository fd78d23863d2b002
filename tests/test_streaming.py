"""Tests for streaming jobs, including restarts and crash recovery."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardloom.model.settings import TreeSettings
from cardloom.operators.statistics import quantile
from cardloom.plans import cards, ingest, spending, training
from cardloom.queries import updates
from cardloom.schemas import TRANSACTIONS
from cardloom.sources.store import Store
from cardloom.streaming import closed_months, connect, jobs, replay
from cardloom.streaming.aggregation import running_aggregate
from cardloom.streaming.connect import (
    LAST_BATCH_KEY,
    run_available_now,
    read_parquet_stream,
)
from tests.support import collect_by_key, make_transactions, rows_of, settings


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends transactions to a landing folder and returns its stream."""

    def append_transactions(*overrides):
        folder = str(tmp_path / "landing")
        make_transactions(spark, *overrides).coalesce(1).write.mode("append").parquet(
            folder
        )
        return read_parquet_stream(spark, folder, TRANSACTIONS)

    return append_transactions


def test_crash_after_commit_does_not_double_count(spark, store, deliver, monkeypatch):
    def crash(*_, **__):
        raise InterruptedError

    stream = deliver({"merchant_id": "M_1"}, {"merchant_id": "M_2"})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "_remove_own_folders", crash)
        run_available_now(jobs.card_profile(stream, store))
    assert store.note(LAST_BATCH_KEY) == "0"

    stream = deliver({"merchant_id": "M_2"}, {"merchant_id": None, "city_id": None})
    for _ in range(2):
        run_available_now(jobs.card_profile(stream, Store(spark, store.folder)))
    (card,) = store.read(jobs.PROFILE_TABLE).collect()
    assert (
        card.transactions_count,
        card.merchant_id_nunique,
        card.city_id_nunique,
    ) == (4, 3, 1)


@pytest.mark.parametrize("statistic", [quantile(0.5, "median"), "size"])
def test_unsupported_streaming_aggregations_are_rejected(deliver, statistic):
    with pytest.raises(ValueError, match="cannot be kept over a stream"):
        running_aggregate(deliver({}), ["card_id"], {"purchase_amount": [statistic]})


def test_raw_files_are_ingested_on_arrival(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Synthetic files with different headers; one line is deliberately malformed.
    files = {
        "a.csv": "card_id,month_lag\nC_1,-1\nC_1,x\n",
        "b.csv": "month_lag,card_id\n-2,C_2\n",
    }
    for name, text in files.items():
        Path(landing_dir, name).write_text(text)
        run_available_now(
            jobs.ingest_files(spark.readStream.text(str(landing_dir)), store)
        )
    accepted_df = store.read(ingest.ACCEPTED_TABLE).select(
        "file_name", "card_id", "month_lag"
    )
    assert rows_of(accepted_df) == [("a.csv", "C_1", -1), ("b.csv", "C_2", -2)]
    assert rows_of(store.read(ingest.QUARANTINE_TABLE)) == [
        ("a.csv", 3, "month_lag", "C_1,x")
    ]


def test_micro_batches_leave_no_files_in_checkpoint_dir(
    spark, store, deliver, tmp_path
):
    raw_dir = tmp_path / "raw"
    make_transactions(spark, {}, {}).coalesce(1).write.csv(str(raw_dir), header=True)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    paths_before = set(Path(checkpoint_dir).rglob("*"))
    run_available_now(closed_months.publish_closed_months(deliver({}), store))
    ingest_store = Store(spark, str(tmp_path / "loaded"))
    run_available_now(
        jobs.ingest_files(spark.readStream.text(str(raw_dir)), ingest_store)
    )
    assert set(Path(checkpoint_dir).rglob("*")) <= paths_before
    assert (
        ingest.read_ledger(ingest_store).count()
        == closed_months.read_monthly_report(store).count()
        == 1
    )


def test_state_store_defaults_to_rocksdb_unless_configured(spark, store, deliver):
    stream = deliver({})
    hdfs_provider = connect.ROCKSDB_PROVIDER.replace("RocksDB", "HDFSBacked")
    with settings(spark, {connect.STATE_STORE_SETTING: hdfs_provider}):
        jobs.period_stats(stream, store)
        assert spark.conf.get(connect.STATE_STORE_SETTING) == hdfs_provider
        spark.conf.unset(connect.STATE_STORE_SETTING)
        jobs.period_stats(stream, store)
        assert spark.conf.get(connect.STATE_STORE_SETTING) == connect.ROCKSDB_PROVIDER


def test_closed_month_is_published_once_and_evicted_from_state(store, deliver):
    def run_batch(*dates, extra_rows=()):
        rows = [
            {"purchase_date": datetime(2017, *parts), "purchase_amount": 1.0}
            for parts in dates
        ]
        stream = deliver(*rows, *extra_rows)
        run_available_now(
            closed_months.publish_closed_months(stream, store, timedelta(days=3), 2)
        )

    def read_monthly_totals(table_name):
        return rows_of(
            store.read(table_name).select("month_start", "purchase_amount_sum")
        )

    run_batch((1, 5), (2, 3, 23), extra_rows=[{"purchase_date": datetime(2021, 2, 9)}])
    assert read_monthly_totals(closed_months.PUBLISHED_TABLE) == []
    run_batch((1, 31), (2, 4), (2, 5))
    assert read_monthly_totals(closed_months.PUBLISHED_TABLE) == [
        (date(2017, 1, 1), 2.0)
    ]
    far_future_row = {"purchase_date": datetime(2917, 2, 1)}
    run_batch(
        (1, 20),
        (2, 1),
        extra_rows=[{"card_id": None}, {"purchase_date": None}, far_future_row],
    )

    assert read_monthly_totals(closed_months.PUBLISHED_TABLE) == [
        (date(2017, 1, 1), 2.0)
    ]
    assert read_monthly_totals(closed_months.OPEN_TABLE) == [
        (date(2017, 2, 1), 4.0),
        (date(2021, 2, 1), -0.5),
        (date(2917, 2, 1), -0.5),
    ]
    reasons = store.read(closed_months.QUARANTINE_TABLE).select("reason")
    assert rows_of(reasons) == [("month_closed",), ("no_card",), ("no_date",)]


def test_future_event_times_do_not_close_months_early(spark, medium_dir, store):
    feed = spark.read.parquet(f"{medium_dir}/purchase_feed.parquet")
    batched_df = feed.withColumn(
        replay.DELIVERY, F.date_format("received_at", "yyyyMM")
    )
    replay.replay_table(
        batched_df, partial(closed_months.publish_closed_months, store=store), 3
    )
    last_published = (
        store.read(closed_months.PUBLISHED_TABLE).agg(F.max("month_start")).first()[0]
    )
    assert feed.filter("year(purchase_date) > 2018").count() > 0
    assert last_published == date(2018, 1, 1)
    late_df = store.read(closed_months.QUARANTINE_TABLE).filter(
        "reason = 'month_closed'"
    )
    assert 0 < late_df.count() < 0.02 * feed.count()


def test_monthly_report_counts_reconcile_with_source(spark, awkward_dir, inputs):
    report = updates.stream_closed_months(spark, awkward_dir)
    keys = ["card_id", "month_start"]
    report_counts = report.groupBy(*keys).agg(F.sum("transactions_count"))
    source_counts = (
        inputs.history().groupBy("card_id", F.trunc("purchase_date", "month")).count()
    )
    assert rows_of(report_counts) == rows_of(source_counts)
    accepted_by_key = collect_by_key(report.filter("status != 'set_aside'"), *keys)
    assert {row.status for row in accepted_by_key.values()} == {"published", "open"}


def test_empty_table_can_be_replayed(store, inputs):
    empty_df = replay.assign_scattered_deliveries(inputs.history().limit(0), 2)
    replay.replay_table(empty_df, lambda stream: jobs.period_stats(stream, store), 2)
    assert store.read(jobs.PERIOD_TABLE).count() == 0


def test_streaming_scores_match_full_recompute(spark, inputs):
    history, late = inputs.history(), inputs.late()

    def build_model_table(transactions):
        cards_df = cards.union_card_sets(cards.labelled(inputs.train()), inputs.test())
        return training.model_table(
            cards_df, spending.feature_set_1(transactions, inputs.new())
        )

    def score_test_cards(df):
        test_df = cards.filter_card_set(df, "test")
        return dict(training.score_cards(model, test_df, ["card_id"]).collect())

    initial_df = build_model_table(history)
    settings = TreeSettings(
        max_depth=4, min_leaf_rows=3, learning_rate=0.3, max_rounds=5
    )
    model = training.fit_model(cards.filter_card_set(initial_df, "train"), settings)
    streamed_df = updates.stream_score_cards(spark, inputs.folder, settings)

    initial = score_test_cards(initial_df)
    rebuilt = score_test_cards(
        build_model_table(history.unionByName(late.drop("received_at")))
    )
    late_counts = dict(late.groupBy("card_id").count().collect())
    assert rebuilt != initial
    assert all(
        rebuilt[card_id] == initial[card_id]
        for card_id in initial.keys() - late_counts.keys()
    )
    assert rows_of(streamed_df) == [
        (card_id, late_counts.get(card_id, 0), initial[card_id], rebuilt[card_id])
        for card_id in sorted(initial)
    ]
