"""Check that a replay scales its number of state partitions with input size."""

from cardloom.streaming import jobs, replay
from tests.support import make_transactions, rows_of, settings

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def test_large_replay_uses_more_state_partitions(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "_BYTES_PER_PARTITION", 3000, raising=False)
    df = make_transactions(
        spark, *({"city_id": n, "month_lag": -(n % 2)} for n in range(20))
    ).coalesce(1)
    with settings(spark, {SHUFFLE_PARTITIONS_SETTING: "1"}):
        replay.replay_table(
            replay.assign_scattered_deliveries(df, 2),
            lambda s: jobs.period_stats(s, store),
            2,
        )
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "1"
    assert len(list(tmp_path.glob("store/_progress/state/0/[0-9]*"))) > 1
    counts_df = store.read(jobs.PERIOD_TABLE).select(
        "month_lag", "purchase_amount_count"
    )
    assert rows_of(counts_df) == [(-1, 10), (0, 10)]
