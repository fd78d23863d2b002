"""Check that model table feature aggregation scales its partition count with history size."""

from threading import Barrier

import pytest

from cardloom.queries import modelling, shared
from cardloom.schemas import TRAIN_CARDS
from tests.support import make_transactions, rows_of, settings

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
CARD_IDS = "abcdefghij"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create an input directory of synthetic cards, each with one purchase per transaction table."""
    path = tmp_path_factory.mktemp("cards")
    for name in ("historical_transactions", "new_merchant_transactions"):
        make_transactions(spark, *({"card_id": c} for c in CARD_IDS)).coalesce(
            1
        ).write.parquet(str(path / name))
    train_df = spark.createDataFrame(
        [{"card_id": c, "target": 1.0} for c in CARD_IDS], TRAIN_CARDS
    )
    train_df.write.parquet(str(path / "train_cards"))
    return str(path)


@pytest.mark.usefixtures("as_if_large")
def test_large_history_uses_more_partitions(spark, folder, monkeypatch):
    monkeypatch.setattr(shared, "_HISTORY_BYTES_PER_PARTITION", 1000, raising=False)
    with settings(spark, {SHUFFLE_PARTITIONS_SETTING: "1"}):
        model_df = modelling._model_table_with_folds(spark, folder)
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "1"
    assert len(model_df.inputFiles()) > 1
    assert rows_of(model_df.select("card_id", "auth_transactions_count")) == [
        (c, 1) for c in CARD_IDS
    ]


def test_fold_assignment_and_feature_preparation_run_concurrently(
    spark, folder, monkeypatch
):
    def with_barrier(func):
        def wait_and_run(*args):
            barrier.wait(timeout=10)
            return func(*args)

        return wait_and_run

    barrier = Barrier(2)
    monkeypatch.setattr(modelling, "sieve_for", with_barrier(modelling.sieve_for))
    monkeypatch.setattr(
        modelling.cards, "with_folds", with_barrier(modelling.cards.with_folds)
    )
    counts_df = (
        modelling._model_table_with_folds(spark, folder)
        .groupBy("fold")
        .sum("new_transactions_count")
    )
    assert rows_of(counts_df) == [(fold, 2) for fold in range(1, 6)]
