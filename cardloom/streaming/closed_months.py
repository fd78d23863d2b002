"""Publish each card's calendar-month statistics exactly once from an unbounded stream.

A month closes when event time passes its end plus a grace period. Its statistics are then published
and evicted from the open table, which keeps that table bounded. Purchases that arrive for a closed
month, or that have no card or date, are quarantined with a reason.

Event time comes only from purchase dates, and some terminals' clocks are wrong. It therefore only
advances to a month whose purchase count is a minimum fraction of the busiest month's, both in the
batch and cumulatively. Purchases dated further in the future stay in the open table.

Spark's watermarks are unsuitable here: their windows have a fixed length, unlike months, and they
silently drop late rows. Instead, the cutoff date is kept in the store, and each batch commits it
atomically with the open, published and quarantined rows.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardloom.functions.temporal import timestamp_ntz_literal, month_start
from cardloom.operators.stacking import union_with_source
from cardloom.operators.summaries import MergeableSummary
from cardloom.plans.incremental import upsert_summaries
from cardloom.plans.presets import ROW_COUNT
from cardloom.plans.purchases import with_month
from cardloom.schemas import CARD_KEY
from cardloom.sources.store import Commit, Store
from cardloom.streaming.connect import commit_batches
from cardloom.workspace import materialize_as_parquet

OPEN_TABLE = "open"
PUBLISHED_TABLE = "published"
QUARANTINE_TABLE = "set_aside"
GRACE_PERIOD = timedelta(days=3)
MIN_SUPPORT_ROWS = 10
MIN_SUPPORT_FRACTION = 0.05

_MONTHLY_COUNTS_TABLE = "pace"
_MONTHLY_COUNTS = MergeableSummary(["month_start"], {CARD_KEY: ["size"]})
_CLOSED_BEFORE_KEY = "closed_before"
_CARD_MONTH_SUMMARY = MergeableSummary(
    [CARD_KEY, "month_start"],
    {CARD_KEY: ["size"], "purchase_amount": ["sum", "mean", "min", "max", "std"]},
)


def publish_closed_months(
    stream: DataFrame,
    store: Store,
    grace: timedelta = GRACE_PERIOD,
    support_rows: int = MIN_SUPPORT_ROWS,
    support_share: float = MIN_SUPPORT_FRACTION,
) -> DataStreamWriter:
    """Maintain the open, published and quarantine tables for a purchase stream.

    With dates shifted back by `grace`, the cutoff advances to a month once it has `support_rows`
    purchases and `support_share` of the busiest month's count. The share must be met both
    cumulatively and within the current batch.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        closed_before = date.fromisoformat(
            store.note(_CLOSED_BEFORE_KEY) or str(date.min)
        )
        late_reason = F.when(
            F.col("purchase_date") < timestamp_ntz_literal(closed_before),
            "month_closed",
        )
        flagged_df = batch_df.withColumn("reason", F.coalesce("reason", late_reason))
        commit.append(QUARANTINE_TABLE, flagged_df.filter(F.col("reason").isNotNull()))
        valid_df = flagged_df.filter(F.col("reason").isNull())
        upsert_summaries(
            commit, OPEN_TABLE, _CARD_MONTH_SUMMARY, _CARD_MONTH_SUMMARY.of(valid_df)
        )

        shifted_df = valid_df.withColumn(
            "month_start", month_start(F.col("purchase_date") - grace)
        )
        latest_month = _update_latest_supported_month(
            commit, _MONTHLY_COUNTS.of(shifted_df), support_rows, support_share
        )
        cutoff = max(closed_before, latest_month or closed_before)
        if cutoff > closed_before or not commit.has_table(PUBLISHED_TABLE):
            _close_months(commit, cutoff)

    return commit_batches(
        with_month(stream).withColumn("reason", _rejection_reason()),
        store,
        process_batch,
    )


def read_monthly_report(store: Store) -> DataFrame:
    """Summarize all purchases by `status` (published, open, set_aside), card and month."""
    quarantine_groups = store.read(QUARANTINE_TABLE).groupBy(*_CARD_MONTH_SUMMARY.keys)
    stats_by_status = {
        PUBLISHED_TABLE: store.read(PUBLISHED_TABLE),
        OPEN_TABLE: _finalize_monthly_stats(store.read(OPEN_TABLE)),
        QUARANTINE_TABLE: quarantine_groups.agg(F.count("*").alias(ROW_COUNT)),
    }
    return union_with_source(stats_by_status, "status")


def _rejection_reason() -> Column:
    """Return the rejection reason for a purchase with no card or date, and null otherwise."""
    return F.when(F.col(CARD_KEY).isNull(), "no_card").when(
        F.col("purchase_date").isNull(), "no_date"
    )


def _update_latest_supported_month(
    commit: Commit, batch_counts_df: DataFrame, min_rows: int, min_fraction: float
) -> date | None:
    """Add a batch's monthly counts to the totals and return the latest month with enough support."""
    batch_counts_df = materialize_as_parquet(batch_counts_df, "pace")
    row_count = F.col("card_id_size")
    upsert_summaries(commit, _MONTHLY_COUNTS_TABLE, _MONTHLY_COUNTS, batch_counts_df)

    def filter_by_min_fraction(counts_df: DataFrame) -> DataFrame:
        return counts_df.filter(
            row_count >= min_fraction * counts_df.agg(F.max(row_count)).scalar()
        )

    supported_df = filter_by_min_fraction(commit.read(_MONTHLY_COUNTS_TABLE)).filter(
        row_count >= min_rows
    )
    candidates_df = supported_df.join(
        filter_by_min_fraction(batch_counts_df), "month_start", "left_semi"
    )
    return candidates_df.agg(F.max("month_start")).first()[0]


def _close_months(commit: Commit, cutoff: date) -> None:
    open_df = commit.read(OPEN_TABLE)
    should_close = F.col("month_start") < timestamp_ntz_literal(cutoff).cast("date")
    commit.append(
        PUBLISHED_TABLE, _finalize_monthly_stats(open_df.filter(should_close))
    )
    commit.replace(OPEN_TABLE, open_df.filter(~should_close))
    commit.note(_CLOSED_BEFORE_KEY, str(cutoff))


def _finalize_monthly_stats(summary_df: DataFrame) -> DataFrame:
    stats_df = summary_df.select(
        *_CARD_MONTH_SUMMARY.keys, *_CARD_MONTH_SUMMARY.finished()
    )
    return stats_df.withColumnRenamed("card_id_size", ROW_COUNT)
