"""Incremental table updates from late-arriving batches or a replayed stream.

Each query populates a new store and returns its final contents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.model.settings import QUICK_SETTINGS, TreeSettings
from cardloom.plans import incremental, ingest
from cardloom.plans.cards import filter_card_set
from cardloom.queries.shared import all_cards_table, saved_model
from cardloom.sources.store import Store
from cardloom.sources.tables import InputFolder
from cardloom.streaming import closed_months, jobs, replay, scoring
from cardloom.streaming.replay import DELIVERY
from cardloom.workspace import new_work_folder

# A replayed stream is stopped and restarted between file batches.
NUM_FILE_BATCHES = 3


def upsert_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-card features from history, then upsert each late-arriving batch in order."""
    inputs = InputFolder(spark, data_dir)
    table = incremental.CardFeatureTable(_new_store(spark))
    table.load_history(inputs.history())
    table.apply_deliveries(inputs.late())
    return table.read()


def merge_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late transactions into the stored statistics and return the monthly card profile."""
    inputs = InputFolder(spark, data_dir)
    table = incremental.MonthlyStatsTable(_new_store(spark))
    table.load_history(inputs.history())
    table.apply_deliveries(inputs.late())
    return table.profile()


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw files and return the ingestion ledger of accepted, rejected and empty lines."""
    store = _new_store(spark)
    lines = InputFolder(spark, data_dir).parquet("transaction_csv_lines")
    replay.replay_files(
        lines, lambda stream: jobs.ingest_files(stream, store), NUM_FILE_BATCHES
    )
    return ingest.read_ledger(store)


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean late transactions and append them to a table as they arrive."""
    path = new_work_folder(spark, "cleaned")
    late = _with_delivery_label(InputFolder(spark, data_dir).late())
    replay.replay_table(
        late, lambda stream: jobs.clean_transactions(stream, path), NUM_FILE_BATCHES
    )
    return spark.read.parquet(path)


def stream_card_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all historical transactions and return the running profile of each card."""
    store = _new_store(spark)
    history = replay.assign_scattered_deliveries(
        InputFolder(spark, data_dir).history(), NUM_FILE_BATCHES
    )
    replay.replay_table(
        history, lambda stream: jobs.card_profile(stream, store), NUM_FILE_BATCHES
    )
    return store.read(jobs.PROFILE_TABLE)


def stream_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream historical and then late transactions, and return monthly statistics per card."""
    inputs = InputFolder(spark, data_dir)
    store = _new_store(spark)
    late = _with_delivery_label(inputs.late()).drop("received_at")
    transactions = inputs.history().withColumn(DELIVERY, F.lit("0")).unionByName(late)
    replay.replay_table(
        transactions, lambda stream: jobs.period_stats(stream, store), NUM_FILE_BATCHES
    )
    return store.read(jobs.PERIOD_TABLE)


def stream_daily_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream history and return daily volume and approval rate for train, test and unlisted cards."""
    inputs = InputFolder(spark, data_dir)
    store = _new_store(spark)
    train, test = inputs.train(), inputs.test()
    replay.replay_table(
        replay.assign_scattered_deliveries(inputs.history(), NUM_FILE_BATCHES),
        lambda stream: jobs.daily_approval(stream, train, test, store),
        NUM_FILE_BATCHES,
    )
    return jobs.read_daily_approval(store)


def stream_closed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream history in storage order and report published, open and quarantined months per card."""
    store = _new_store(spark)
    history = InputFolder(spark, data_dir).parquet("historical_transactions")
    replay.replay_table(
        replay.assign_sequential_deliveries(history, NUM_FILE_BATCHES),
        lambda stream: closed_months.publish_closed_months(stream, store),
        NUM_FILE_BATCHES,
    )
    return closed_months.read_monthly_report(store)


def stream_score_cards(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SETTINGS
) -> DataFrame:
    """Score the test cards with the same saved model before and after late transactions arrive."""
    inputs = InputFolder(spark, data_dir)
    store = _new_store(spark)
    table = all_cards_table(inputs)
    model = saved_model(filter_card_set(table, "train"), settings)
    scoring.initialize_tracked_cards(
        filter_card_set(table, "test"), inputs.history(), model, store
    )
    late = _with_delivery_label(inputs.late())
    replay.replay_table(
        late,
        lambda stream: scoring.rescore_cards(stream, model, store),
        NUM_FILE_BATCHES,
    )
    return store.read(scoring.PREDICTIONS_TABLE)


def _new_store(spark: SparkSession) -> Store:
    return Store(spark, new_work_folder(spark, "store"))


def _with_delivery_label(late: DataFrame) -> DataFrame:
    """Add a delivery label to each late transaction, using the date it was received."""
    return late.withColumn(DELIVERY, F.col("received_at").cast("date").cast("string"))
