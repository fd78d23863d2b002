"""Check that the history of tracked cards is read once, however many aggregations use it."""

from cardloom.model.boosting import BoostedModel
from cardloom.model.inputs import InputLayout
from cardloom.streaming import scoring
from tests.support import make_transactions, rows_of, table


def test_history_is_read_once(spark, store):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    history_df = make_transactions(spark, *({"card_id": card_id} for card_id in "aab"))
    cards_df = table(spark, "card_id string, x double", ("a", 1.0))
    model = BoostedModel(InputLayout(["x"], {}), 2.0, [])
    scoring.initialize_tracked_cards(
        cards_df, history_df.mapInArrow(count_rows, history_df.schema), model, store
    )
    assert rows_read.value == 3
    assert rows_of(store.read(scoring.PREDICTIONS_TABLE)) == [("a", 0, 2.0, 2.0)]
