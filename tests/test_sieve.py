"""The join key prefilter drops most transactions of unlisted cards and none of listed cards."""

import pytest

from cardloom.operators import joins
from cardloom.plans import habits, training
from cardloom.queries import modelling
from cardloom.schemas import TRAIN_CARDS
from tests.support import get_query_plan, make_transactions, rows_of, table


@pytest.mark.usefixtures("as_if_large")
def test_prefilter_keeps_matching_keys_and_drops_most_others(spark):
    df = spark.range(6000).selectExpr("string(id % 3000) AS key")
    filtered_df = joins.sieve_for(df.filter("key < 1000"), "key")(df)
    assert filtered_df.filter("key < 1000").count() == 2000
    assert filtered_df.filter("key >= 1000").count() < 800
    assert "hashpartitioning(key" not in get_query_plan(filtered_df)


def test_no_false_negatives_with_saturated_filter_or_different_key_type(
    spark, monkeypatch
):
    keys_df = spark.range(1000)
    assert (
        joins.sieve_for(keys_df, "id")(keys_df.selectExpr("int(id) AS id")).count()
        == 1000
    )
    monkeypatch.setattr(joins, "_MOST_SIEVE_WORDS", 2)
    assert joins.sieve_for(keys_df, "id")(keys_df).count() == 1000


def test_category_means_include_filtered_out_cards(spark):
    amounts = {"a": 1.0, "b": 3.0}
    history = make_transactions(
        spark, *({"card_id": c, "purchase_amount": x} for c, x in amounts.items())
    )
    prefilter = joins.sieve_for(table(spark, "card_id string", ("a",)), "card_id")
    profile = habits.build_calendar_profile(history, history.limit(0), sift=prefilter)
    assert rows_of(profile.select("card_id", "category_2_mean_mean")) == [("a", 2.0)]


def test_training_computes_no_features_for_an_unlisted_card(
    spark, tmp_path, monkeypatch
):
    for name in ("historical_transactions", "new_merchant_transactions"):
        make_transactions(spark, {"card_id": "a"}, {"card_id": "b"}).write.parquet(
            str(tmp_path / name)
        )
    train_df = spark.createDataFrame([{"card_id": "a", "target": 1.0}], TRAIN_CARDS)
    train_df.write.parquet(str(tmp_path / "train_cards"))
    monkeypatch.setattr(training, "model_table", lambda _, tables: tables)
    tables = modelling._model_table_with_folds(spark, str(tmp_path))
    assert [rows_of(df.select("card_id")) for df in tables.values()] == [[("a",)]] * 3
