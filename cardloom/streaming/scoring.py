"""Incrementally update card predictions from a stream of late-arriving purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardloom.concurrency import run_concurrently
from cardloom.model.boosting import BoostedModel
from cardloom.operators.aggregation import group_size
from cardloom.operators.joins import filter_by_keys, merge_features, sieve_for
from cardloom.plans import spending
from cardloom.plans.history_summary import HistorySummary
from cardloom.plans.incremental import append_new_rows, upsert_summaries
from cardloom.plans.training import score_cards
from cardloom.schemas import CARD_KEY, TRANSACTIONS
from cardloom.sources.store import Commit, Store
from cardloom.streaming.connect import commit_batches
from cardloom.workspace import materialize_as_parquet

PREDICTIONS_TABLE = "predictions"

_INPUTS_TABLE = "inputs"
_TOTALS_TABLE = "totals"
_MONTHS_TABLE = "months"
_VISITS_TABLE = "visits"
_VISIT_COUNTS_TABLE = "visit_counts"
_PASSTHROUGH_COLUMNS = [CARD_KEY, "late_rows", "initial_prediction"]


def initialize_tracked_cards(
    features_df: DataFrame,
    history_df: DataFrame,
    model: BoostedModel,
    store: Store,
    config: spending.FeatureConfig = spending.FULL_CONFIG,
) -> None:
    """Store the tracked cards' features, history summaries and scores, if not yet initialized."""
    if store.has_table(PREDICTIONS_TABLE):
        return
    with store.commit() as commit:
        tracked_df = commit.append(_INPUTS_TABLE, features_df)
        tracked_history_df = filter_by_keys(
            sieve_for(tracked_df, CARD_KEY)(history_df), tracked_df, CARD_KEY
        )
        # Materialize the join so that it is not recomputed for each of the three summaries.
        _take_in(
            commit,
            materialize_as_parquet(tracked_history_df, "followed-history"),
            config,
        )
        scores_df = score_cards(model, tracked_df, [CARD_KEY]).withColumns(
            {
                "late_rows": F.lit(0).cast("bigint"),
                "initial_prediction": F.col("prediction"),
            }
        )
        commit.upsert(
            PREDICTIONS_TABLE,
            scores_df.select(*_PASSTHROUGH_COLUMNS, "prediction"),
            [CARD_KEY],
        )


def rescore_cards(
    late_stream: DataFrame,
    model: BoostedModel,
    store: Store,
    config: spending.FeatureConfig = spending.FULL_CONFIG,
) -> DataStreamWriter:
    """Rescore the tracked cards affected by each batch of late-arriving history rows.

    The batch is merged into the stored summaries, so earlier purchases are never reread and the
    cost per late row is independent of a card's history size. Other features and cards are unchanged.
    """
    summary = HistorySummary(config.spec)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        late_counts_df = materialize_as_parquet(
            group_size(batch_df, [CARD_KEY], "arrived"), "arrivals"
        )
        affected_df = materialize_as_parquet(
            commit.read(PREDICTIONS_TABLE, only=late_counts_df.select(CARD_KEY))
            .join(late_counts_df, CARD_KEY)
            .withColumn("late_rows", F.col("late_rows") + F.col("arrived"))
            .select(*_PASSTHROUGH_COLUMNS),
            "touched-cards",
        )
        _take_in(commit, filter_by_keys(batch_df, affected_df, CARD_KEY), config)
        inputs_df, *summary_dfs = (
            commit.read(name, only=affected_df.select(CARD_KEY))
            for name in (
                _INPUTS_TABLE,
                _TOTALS_TABLE,
                _MONTHS_TABLE,
                _VISIT_COUNTS_TABLE,
            )
        )
        updated_df = summary.features(*summary_dfs)
        unchanged_df = inputs_df.drop(*updated_df.drop(CARD_KEY).columns)
        features_df = merge_features(affected_df, [unchanged_df, updated_df], CARD_KEY)
        commit.upsert(
            PREDICTIONS_TABLE,
            score_cards(model, features_df, _PASSTHROUGH_COLUMNS),
            [CARD_KEY],
        )

    return commit_batches(late_stream.select(*TRANSACTIONS.names), store, process_batch)


def _take_in(
    commit: Commit, transactions_df: DataFrame, config: spending.FeatureConfig
) -> None:
    summary = HistorySummary(config.spec)
    prepared_df = config.prepare(transactions_df)

    def update_visit_counts() -> None:
        new_visits_df = append_new_rows(
            commit, _VISITS_TABLE, summary.visits_of(prepared_df)
        )
        counts_df = summary.count_visits(new_visits_df)
        upsert_summaries(commit, _VISIT_COUNTS_TABLE, summary.visit_counts, counts_df)

    run_concurrently(
        transactions_df.sparkSession,
        lambda: upsert_summaries(
            commit, _TOTALS_TABLE, summary.totals, summary.totals_of(prepared_df)
        ),
        lambda: upsert_summaries(
            commit, _MONTHS_TABLE, summary.months, summary.months_of(prepared_df)
        ),
        update_visit_counts,
    )
