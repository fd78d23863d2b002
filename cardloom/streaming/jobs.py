"""Streaming jobs for purchases: ingestion, cleaning and running statistics.

None of them sets a watermark, because purchases must be counted no matter how late they arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardloom import filesystem
from cardloom.operators.cleaning import drop_missing
from cardloom.operators.summaries import MergeableSummary
from cardloom.plans import ingest, purchases, spending
from cardloom.plans.cards import CARD_SET, union_card_sets
from cardloom.plans.incremental import upsert_summaries
from cardloom.schemas import CARD_KEY
from cardloom.sources.csv_files import number_lines, with_file_metadata
from cardloom.sources.store import Commit, Store
from cardloom.streaming.aggregation import running_aggregate
from cardloom.streaming.connect import PROGRESS_FOLDER, commit_batches, upsert_aggregate

PROFILE_TABLE = "card_profile"
PERIOD_TABLE = "period_stats"

RUNNING_PROFILE_SPEC = {
    "authorized_flag": ["mean"],
    "merchant_id": ["nunique"],
    "city_id": ["nunique"],
    "purchase_amount": ["sum", "mean", "max", "min", "std"],
    "purchase_date": ["min", "max"],
}

_DAILY_TABLE = "daily_approval"
_DAILY_TOTALS = MergeableSummary(
    ["purchase_day", CARD_SET],
    dict.fromkeys(["rows", "decided", "approved", "amount"], ["sum"]),
)


def ingest_files(text_stream: DataFrame, store: Store) -> DataStreamWriter:
    """Ingest raw purchase files from a text stream, using each file's header. See `plans.ingest`."""
    return commit_batches(
        with_file_metadata(text_stream),
        store,
        lambda batch_df, commit: ingest.load_lines(number_lines(batch_df), commit),
    )


def clean_transactions(stream: DataFrame, path: str) -> DataStreamWriter:
    """Add each purchase's segment, clean it and append it to the Parquet table at `path`."""
    cleaned_df = purchases.clean(purchases.with_segment(stream))
    checkpoint_path = filesystem.join(path, PROGRESS_FOLDER)
    return cleaned_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint_path
    )


def card_profile(stream: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain a running profile per card in `PROFILE_TABLE`, including exact distinct counts."""
    profile_df = running_aggregate(
        purchases.clean(stream), [CARD_KEY], RUNNING_PROFILE_SPEC, spending.ROW_COUNT
    )
    return upsert_aggregate(profile_df, store, PROFILE_TABLE, [CARD_KEY])


def period_stats(stream: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain monthly statistics per card in `PERIOD_TABLE`, updating them as late rows arrive."""
    stats_df = spending.monthly_stats(stream)
    return upsert_aggregate(stats_df, store, PERIOD_TABLE, [CARD_KEY, "month_lag"])


def daily_approval(
    stream: DataFrame, train_df: DataFrame, test_df: DataFrame, store: Store
) -> DataStreamWriter:
    """Maintain daily totals for train, test and unlisted cards. See `read_daily_approval`.

    A stream-static join would be skewed, sending all purchases of a high-volume card to one task.
    Each batch is therefore pre-aggregated by card and day before joining the card lookup table.
    """
    card_lookup_df = (
        union_card_sets(train_df, test_df)
        .groupBy(CARD_KEY)
        .agg(F.bool_or(F.col(CARD_SET) == "train").alias("in_train"))
    )
    in_train = F.col("in_train")
    authorized_flag = F.col("authorized_flag")
    card_set = F.when(in_train, "train").when(~in_train, "test").otherwise("unlisted")

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        card_daily_df = batch_df.groupBy(CARD_KEY, "purchase_day").agg(
            F.count("*").alias("rows"),
            F.count(authorized_flag).alias("decided"),
            F.sum(authorized_flag).alias("approved"),
            F.sum(F.when(authorized_flag == 1, F.col("purchase_amount"))).alias(
                "amount"
            ),
        )
        enriched_df = card_daily_df.join(card_lookup_df, CARD_KEY, "left").withColumn(
            CARD_SET, card_set
        )
        upsert_summaries(
            commit, _DAILY_TABLE, _DAILY_TOTALS, _DAILY_TOTALS.of(enriched_df)
        )

    purchases_df = drop_missing(purchases.clean(stream), ["purchase_date"]).select(
        CARD_KEY,
        F.col("purchase_date").cast("date").alias("purchase_day"),
        "authorized_flag",
        "purchase_amount",
    )
    return commit_batches(purchases_df, store, process_batch)


def read_daily_approval(store: Store) -> DataFrame:
    """Return the purchase count, approval rate and approved amount per day and card set."""
    return store.read(_DAILY_TABLE).select(
        *_DAILY_TOTALS.keys,
        F.col("rows_sum").alias(spending.ROW_COUNT),
        F.try_divide("approved_sum", "decided_sum").alias("authorized_flag_mean"),
        F.col("amount_sum").alias("approved_amount_sum"),
    )
