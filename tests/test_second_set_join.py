"""Feature set 2 joins on card_id and card_set without reshuffling feature set 1."""

import pytest

from cardloom.plans import cards, habits, training
from cardloom.schemas import TRAIN_CARDS
from tests.support import count_plan_nodes, rows_of, table


@pytest.mark.usefixtures("as_if_large")
def test_cards_and_each_feature_table_are_shuffled_once(spark):
    cards_df = spark.createDataFrame([{"card_id": "a"}, {"card_id": "b"}], TRAIN_CARDS)
    set_2_rows = [
        ("train", "a", 1),
        ("test", "a", 2),
        ("train", "b", 3),
        (None, "b", 4),
    ]
    tables = {
        "first": table(spark, "card_id string, x int", ("a", 7)),
        habits.TABLE_NAME: table(
            spark, "card_set string, card_id string, y int", *set_2_rows
        ),
    }
    joined_df = training.with_features(
        cards.union_card_sets(cards_df, cards_df), tables
    )
    assert count_plan_nodes(joined_df, "Exchange") == 3
    assert rows_of(joined_df.drop("first_active_month", "target")) == [
        ("test", "a", 7, 2),
        ("test", "b", None, None),
        ("train", "a", 7, 1),
        ("train", "b", None, 3),
    ]
