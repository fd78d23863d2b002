"""Check that the model table is partitioned so training and scoring read separate files."""

from pyspark.sql import functions as F

from cardloom.plans import cards, training
from cardloom.schemas import TRAIN_CARDS
from tests.support import rows_of


def test_train_and_test_cards_are_stored_in_separate_files(spark):
    cards_df = spark.createDataFrame([{"card_id": "a"}, {"card_id": "b"}], TRAIN_CARDS)
    all_cards_df = cards.union_card_sets(cards_df, cards_df).coalesce(1)
    model_df = training.model_table(all_cards_df, {})
    expected_df = training.with_features(all_cards_df, {})
    assert (model_df.dtypes, rows_of(model_df)) == (
        expected_df.dtypes,
        rows_of(expected_df),
    )
    (_, test_file), (_, train_file) = rows_of(
        model_df.select("card_set", F.input_file_name()).distinct()
    )
    assert test_file != train_file
    assert training.model_table(all_cards_df.limit(0), {}).count() == 0
