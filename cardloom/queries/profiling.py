"""Data profiling queries: exact and approximate profiles, frequencies, rankings and key audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators import profiling, ranking, sketches, stacking
from cardloom.operators.aggregation import aggregate_by_spec
from cardloom.operators.cleaning import nans_to_nulls
from cardloom.operators.stacking import union_with_source
from cardloom.operators.statistics import APPROX_NUNIQUE
from cardloom.plans import audits, purchases
from cardloom.plans.presets import ROW_COUNT
from cardloom.plans.purchases import LOG_NAME
from cardloom.plans.spending import MERCHANT_COLUMNS
from cardloom.schemas import CARD_KEY, LABEL
from cardloom.sources.tables import InputFolder, write_table
from cardloom.workspace import new_work_folder

DISCRETE_COLUMNS = [
    "authorized_flag",
    "category_1",
    "category_2",
    "category_3",
    "installments",
    "month_lag",
    "state_id",
    "subsector_id",
]
IDENTIFIER_COLUMNS = [CARD_KEY, "merchant_id", "merchant_category_id", "city_id"]

PREVIEW_PURCHASES = 5
TOP_COUNT = 100
FREQUENT_SHARE, FREQUENT_TOLERANCE = 0.005, 0.001


def card_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness, key uniqueness, value frequencies and label range for the train cards."""
    return audits.card_table_report(InputFolder(spark, data_dir).train())


def card_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap of card IDs across the four input tables."""
    inputs = InputFolder(spark, data_dir)
    return audits.card_key_audit(
        inputs.train(), inputs.test(), inputs.history(), inputs.new()
    )


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the frequency distributions of train and test cards and report their distance."""
    inputs = InputFolder(spark, data_dir)
    return audits.train_test_shift(inputs.train(), inputs.test(), inputs.history())


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count, exact distinct count and range of each column in both logs."""
    logs = InputFolder(spark, data_dir).logs()
    return union_with_source(
        {name: profiling.column_profile(logs[name]) for name in logs}, LOG_NAME
    )


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each column of the historical transactions."""
    return profiling.non_null_counts(InputFolder(spark, data_dir).history())


def null_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of the historical transactions contain missing values."""
    return profiling.null_presence(InputFolder(spark, data_dir).history())


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count for each column of the historical transactions."""
    return profiling.cardinality(InputFolder(spark, data_dir).history())


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum loyalty score."""
    return profiling.value_range(InputFolder(spark, data_dir).train(), [LABEL])


def frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the discrete columns in both logs, ordered by value."""
    logs = purchases.union_logs(**InputFolder(spark, data_dir).logs())
    return profiling.frequency_tables(logs, DISCRETE_COLUMNS, [LOG_NAME])


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of the identifier columns and the logs that contain each value."""
    return profiling.distinct_values(
        InputFolder(spark, data_dir).logs(), IDENTIFIER_COLUMNS
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical transactions per card, most frequent first. Null IDs form one group."""
    history = InputFolder(spark, data_dir).history()
    return profiling.value_counts(history, CARD_KEY, keep_missing=True)


def merchant_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical transactions per merchant, most frequent first."""
    return profiling.value_counts(InputFolder(spark, data_dir).history(), "merchant_id")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first train cards, ordered by ID."""
    return ranking.preview(InputFolder(spark, data_dir).train(), audits.PREVIEW_ROWS)


def preview_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of each log in a deterministic order."""
    previews = {
        name: ranking.preview(log, PREVIEW_PURCHASES, first=[CARD_KEY, "purchase_date"])
        for name, log in InputFolder(spark, data_dir).logs().items()
    }
    return union_with_source(previews, LOG_NAME)


def sort_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the train cards by descending loyalty score, with nulls last."""
    train = nans_to_nulls(InputFolder(spark, data_dir).train())
    return ranking.sort_by(train, [F.desc_nulls_last(LABEL), CARD_KEY])


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 cards by loyalty score."""
    scores = InputFolder(spark, data_dir).train().select(CARD_KEY, LABEL)
    return ranking.top_k(scores, LABEL, CARD_KEY, TOP_COUNT, "card_position")


def semi_join_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all historical transactions for the top 100 cards by loyalty score."""
    inputs = InputFolder(spark, data_dir)
    history = nans_to_nulls(inputs.history())
    scores = inputs.train().select(CARD_KEY, LABEL)
    return ranking.semi_join_top(
        history, scores, LABEL, CARD_KEY, TOP_COUNT, "card_position"
    )


def top_merchant_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all historical transactions for the top 100 merchants by mean purchase amount."""
    history = nans_to_nulls(InputFolder(spark, data_dir).history())
    key_col = "merchant_id"
    score_col = "merchant_mean"
    rank_col = "merchant_position"
    means = aggregate_by_spec(history, [key_col], {"purchase_amount": ["mean"]}).toDF(
        key_col, score_col
    )
    matched = ranking.semi_join_top(
        history, means, score_col, key_col, TOP_COUNT, rank_col
    )
    return matched.select(
        key_col, rank_col, score_col, CARD_KEY, "purchase_date", "purchase_amount"
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three transaction tables by column name, keeping duplicates."""
    inputs = InputFolder(spark, data_dir)
    return nans_to_nulls(
        union_with_source({**inputs.logs(), "late": inputs.late()}, LOG_NAME)
    )


def sorted_union_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and sort the transactions from all three tables by descending purchase amount."""
    transactions = union_all(spark, data_dir)
    ranked = ranking.with_descending_rank(
        transactions, "purchase_amount", "amount_rank"
    )
    return ranking.sort_by(ranked, ["amount_rank"])


def approx_card_nunique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct merchants, merchant categories and locations per card in a single shuffle."""
    approved = purchases.filter_approved(
        purchases.impute_missing(InputFolder(spark, data_dir).history())
    )
    spec = dict.fromkeys(MERCHANT_COLUMNS, [APPROX_NUNIQUE])
    return aggregate_by_spec(approved, [CARD_KEY], spec, ROW_COUNT)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both logs using an approximate distinct count for each column."""
    logs = InputFolder(spark, data_dir).logs()
    profiles = {name: sketches.approx_cardinality(log) for name, log in logs.items()}
    return union_with_source(profiles, LOG_NAME)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which cards and merchants account for at least 0.5% of historical transactions."""
    history = InputFolder(spark, data_dir).history()
    keys = [CARD_KEY, "merchant_id"]
    return sketches.frequent_values(history, keys, FREQUENT_SHARE, FREQUENT_TOLERANCE)


def approx_subsector_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct cards per subsector from stored monthly sketches."""
    transactions = purchases.with_month(
        stacking.union_all(InputFolder(spark, data_dir).logs().values())
    )
    group_col = "subsector_id"
    period_col = "month_start"
    monthly_sketches = sketches.build_reach_sketches(
        transactions, group_col, period_col, CARD_KEY
    )
    stored = spark.read.parquet(
        write_table(monthly_sketches, new_work_folder(spark, "reach"), "monthly")
    )
    reach = sketches.cumulative_reach(stored, group_col, period_col)
    return reach.toDF(group_col, period_col, ROW_COUNT, "month_cards", "cards_to_date")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of four heavy-tailed card features for binning and outlier detection."""
    spec = {
        "merchant_id": ["nunique"],
        "purchase_amount": ["max"],
        "installments": ["max"],
    }
    history = InputFolder(spark, data_dir).history()
    features = aggregate_by_spec(history, [CARD_KEY], spec, ROW_COUNT).drop(CARD_KEY)
    percentiles = sketches.approx_percentiles(features, features.columns)
    return percentiles.withColumnRenamed("value_count", "card_count")
