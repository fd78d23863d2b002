"""Incrementally update stored features with late-arriving data, without rescanning history.

A delivery is a batch of late rows with the same `received_at`. Each delivery is recorded in the
commit that applies it, so updates are idempotent and an interrupted job can resume.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.operators import two_level
from cardloom.operators.aggregation import group_size
from cardloom.operators.cleaning import drop_missing
from cardloom.operators.joins import fits_broadcast, size_in_bytes
from cardloom.operators.stacking import literal_table, union_all
from cardloom.operators.summaries import MergeableSummary
from cardloom.plans.presets import MONTHLY_MEASURES, ROW_COUNT
from cardloom.plans.purchases import filter_approved, impute_missing
from cardloom.schemas import CARD_KEY
from cardloom.sources.store import Commit, Store
from cardloom.workspace import materialize_as_parquet

# Approximate size of each broadcast bucket used to look up a delivery's distinct rows.
PROBE_BYTES = 64 << 20

DELIVERIES_TABLE = "deliveries"
CARDS_TABLE = "cards"
MERCHANTS_TABLE = "merchants"
MONTHS_TABLE = "months"


def upsert_summaries(
    commit: Commit, name: str, summary: MergeableSummary, updates: DataFrame
) -> None:
    """Merge new summaries into a stored table, writing only the affected keys.

    A small key set is broadcast to filter the scan. Filtering by a large one would need a
    sort-merge join per stored version, all in the same task, so in that case the merge itself
    drops the unaffected rows.
    """
    if commit.has_table(name):
        updates = materialize_as_parquet(updates, "fresh")
        keys = updates.select(*summary.keys)
        key_filter = F.broadcast(keys) if fits_broadcast(keys) else None
        updates = summary.merge(commit.read(name, key_filter), updates)
    commit.upsert(name, updates, summary.keys)


def append_new_rows(commit: Commit, name: str, rows: DataFrame) -> DataFrame:
    """Append and return the rows not already in the stored table. `rows` must be distinct."""
    if commit.has_table(name):
        rows = materialize_as_parquet(rows, "delivered")
        # Materialize the buckets sequentially so that only one broadcast is in use at a time.
        existing_dfs = [
            materialize_as_parquet(df, "seen")
            for df in find_existing_rows(commit.read(name), rows)
        ]
        rows = rows.subtract(union_all(existing_dfs))
    return commit.append(name, rows)


def find_existing_rows(stored_df: DataFrame, rows: DataFrame) -> list[DataFrame]:
    """Return the rows of a large `stored_df` that also appear in `rows`, without shuffling it.

    `rows` is measured and hashed into buckets of about `PROBE_BYTES`. Each bucket costs one scan.
    """
    num_buckets = max(math.ceil(size_in_bytes(rows) / PROBE_BYTES), 1)
    bucket_expr = F.pmod(F.xxhash64(*rows.columns), F.lit(num_buckets))
    # Wrap the columns in a struct to make the join null-safe.
    row_struct = F.struct(*rows.columns).alias("row")
    return [
        stored_df.filter(bucket_expr == bucket_id)
        .select(row_struct)
        .join(
            F.broadcast(rows.filter(bucket_expr == bucket_id).select(row_struct)),
            "row",
            "left_semi",
        )
        .select("row.*")
        for bucket_id in range(num_buckets)
    ]


def pending_deliveries(late: DataFrame, store: Store) -> list[str]:
    """Return the labels of deliveries not yet applied to the store, oldest first."""
    if not store.has_table(DELIVERIES_TABLE):
        raise ValueError(f"history has not been loaded into {store.folder}")
    deliveries = (
        late.select("received_at")
        .distinct()
        .select(F.col("received_at").cast("string"))
    )
    return sorted(
        row[0] for row in deliveries.subtract(store.read(DELIVERIES_TABLE)).collect()
    )


@contextmanager
def _commit_deliveries(store: Store, labels: Sequence[str]) -> Iterator[Commit]:
    with store.commit() as commit:
        deliveries = literal_table(store.spark, list(zip(labels)), "received_at string")
        commit.append(DELIVERIES_TABLE, deliveries.coalesce(1))
        yield commit


def _in_deliveries(labels: Sequence[str]) -> Column:
    return F.col("received_at").isin(
        [F.lit(label).cast("timestamp_ntz") for label in labels]
    )


class CardFeatureTable:
    """Per-card features of approved purchases, including an exact distinct merchant count.

    Previously seen (card, merchant) pairs are stored in a separate table, so row size does not
    grow with a card's activity.
    """

    _SUMMARY = MergeableSummary(
        [CARD_KEY],
        {
            CARD_KEY: ["size"],
            "purchase_amount": ["sum", "mean", "std"],
            "purchase_date": ["min", "max"],
            "received_at": ["max"],
        },
    )
    # The stored table adds `merchants_size`. It counts only first-seen merchants, so it is additive.
    _STORED = MergeableSummary([CARD_KEY], {**_SUMMARY.spec, "merchants": ["size"]})

    def __init__(self, store: Store) -> None:
        self.store = store

    def load_history(self, history: DataFrame) -> None:
        """Initialize the table from history, unless it is already loaded."""
        if not self.store.has_table(DELIVERIES_TABLE):
            initial_df = history.withColumn(
                "received_at", F.lit(None).cast("timestamp_ntz")
            )
            self._take_in(initial_df, [])

    def apply_deliveries(self, late: DataFrame) -> None:
        """Upsert the cards in each pending delivery, oldest delivery first."""
        for label in pending_deliveries(late, self.store):
            self._take_in(late.filter(_in_deliveries([label])), [label])

    def read(self) -> DataFrame:
        """Return the features as of the last committed delivery."""
        return (
            self.store.read(CARDS_TABLE)
            .select(CARD_KEY, *self._STORED.finished())
            .select(
                CARD_KEY,
                F.col("card_id_size").alias(ROW_COUNT),
                F.col("merchants_size").alias("merchant_id_nunique"),
                "purchase_amount_sum",
                "purchase_amount_mean",
                "purchase_amount_std",
                "purchase_date_min",
                "purchase_date_max",
                F.col("received_at_max").alias("last_received_at"),
            )
        )

    def _take_in(self, log_df: DataFrame, labels: Sequence[str]) -> None:
        approved = drop_missing(impute_missing(filter_approved(log_df)), [CARD_KEY])
        card_merchants = approved.select(CARD_KEY, "merchant_id").distinct()
        with _commit_deliveries(self.store, labels) as commit:
            new_card_merchants = append_new_rows(
                commit, MERCHANTS_TABLE, card_merchants
            )
            updates = (
                self._SUMMARY.of(approved)
                .join(
                    group_size(new_card_merchants, [CARD_KEY], "merchants_size"),
                    CARD_KEY,
                    "left",
                )
                .fillna({"merchants_size": 0})
            )
            upsert_summaries(commit, CARDS_TABLE, self._STORED, updates)


class MonthlyStatsTable:
    """Mergeable statistics of approved purchases, per card and `month_lag`."""

    _SUMMARY = MergeableSummary(
        [CARD_KEY, "month_lag"], two_level.period_spec(MONTHLY_MEASURES)
    )

    def __init__(self, store: Store) -> None:
        self.store = store

    def load_history(self, history: DataFrame) -> None:
        """Initialize the table from history, unless it is already loaded."""
        if not self.store.has_table(DELIVERIES_TABLE):
            self._take_in(history, [])

    def apply_deliveries(self, late: DataFrame) -> None:
        """Merge all pending deliveries in one commit, upserting the affected months."""
        if labels := pending_deliveries(late, self.store):
            self._take_in(late.filter(_in_deliveries(labels)), labels)

    def read(self) -> DataFrame:
        """Return the statistics for each card and month."""
        return self.store.read(MONTHS_TABLE).select(
            *self._SUMMARY.keys, *self._SUMMARY.finished()
        )

    def profile(self) -> DataFrame:
        """Return the mean and standard deviation of each card's monthly statistics."""
        return two_level.period_profile(self.read(), CARD_KEY)

    def _take_in(self, log_df: DataFrame, labels: Sequence[str]) -> None:
        with _commit_deliveries(self.store, labels) as commit:
            updates = self._SUMMARY.of(filter_approved(log_df))
            upsert_summaries(commit, MONTHS_TABLE, self._SUMMARY, updates)
