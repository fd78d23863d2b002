"""Setup steps shared by several queries."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from cardloom import filesystem, sizing
from cardloom.model.boosting import BoostedModel
from cardloom.model.settings import TreeSettings
from cardloom.plans import cards, purchases, spending, training
from cardloom.sources.tables import InputFolder
from cardloom.workspace import new_work_folder

# Maximum on-disk bytes of historical transactions per shuffle partition when aggregating features.
_HISTORY_BYTES_PER_PARTITION = 24 * 2**20


def load_combined_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union both transaction logs from `data_dir`."""
    return purchases.union_logs(**InputFolder(spark, data_dir).logs())


def feature_tables(inputs: InputFolder) -> training.FeatureTables:
    """Compute the spending features from the transaction logs."""
    return spending.feature_parts(inputs.history(), inputs.new())


def feature_shuffle_partitions(inputs: InputFolder) -> AbstractContextManager[None]:
    """Temporarily scale up shuffle partitions for aggregating the historical transactions.

    With a fixed count, a task's monthly and visit data would exceed its memory and spill to disk.
    """
    history_bytes = filesystem.get_size_in_bytes(
        inputs.spark, inputs.path("historical_transactions")
    )
    return sizing.min_shuffle_partitions(
        inputs.spark, math.ceil(history_bytes / _HISTORY_BYTES_PER_PARTITION)
    )


def all_cards_table(inputs: InputFolder) -> DataFrame:
    """Build the model input table for the labelled cards and the test cards."""
    all_cards = cards.union_card_sets(cards.labelled(inputs.train()), inputs.test())
    with feature_shuffle_partitions(inputs):
        return training.model_table(all_cards, feature_tables(inputs))


def saved_model(train: DataFrame, settings: TreeSettings) -> BoostedModel:
    """Fit a single model on all cards in `train`, save it and return the reloaded model."""
    spark = train.sparkSession
    path = new_work_folder(spark, "model")
    training.fit_model(train, settings).save(spark, path)
    return BoostedModel.load(spark, path)
