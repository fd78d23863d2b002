"""Check that profile tables are finalized without reshuffling their totals."""

import pytest

from cardloom.plans import spending
from tests.support import make_transactions, count_plan_nodes, rows_of


@pytest.mark.usefixtures("as_if_large")
def test_totals_are_shuffled_once_and_visits_twice(spark, monkeypatch):
    monkeypatch.setattr(spending, "checkpoint", lambda df: df)
    history_df = make_transactions(
        spark, {}, {"authorized_flag": "N"}
    ).localCheckpoint()
    assert (
        count_plan_nodes(spending.profile_tables(history_df)["history"], "Exchange")
        == 3
    )


def test_profile_tables_match_history_features(spark):
    history_df = make_transactions(
        spark,
        {},
        {},
        {"merchant_id": None, "city_id": 9000, "purchase_amount": None},
        {"authorized_flag": "N", "merchant_id": "M_2"},
        {"card_id": "C_2", "authorized_flag": "N"},
        {"card_id": "C_3", "authorized_flag": None},
        {"card_id": None},
    ).coalesce(1)
    cards = spending.history_features(history_df).orderBy("card_id").collect()
    tables = spending.profile_tables(history_df)
    for name, expected_cards in {"authorized": cards[:1], "history": cards[:2]}.items():
        columns = tables[name].columns
        assert len(columns) == 49
        assert rows_of(tables[name]) == [
            tuple(card[c] for c in columns) for card in expected_cards
        ]
