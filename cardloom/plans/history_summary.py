"""Historical spending features, derived from summaries built in two scans and updated incrementally.

- *totals* aggregates each card's approved, declined and other purchases.
- *months* aggregates each card's approved purchases per `month_lag`.
- *visits* lists each card's distinct merchants, plus any merchant and location codes outside the
  ranges covered by the bitmaps in totals.

Purchases are aggregated map-side and visits are partitioned by value, which avoids skew: no single
task has to process all rows of a high-volume card.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.temporal import epoch_seconds
from cardloom.operators.cleaning import drop_missing, prefix_columns
from cardloom.operators.distinct_counts import (
    build_out_of_range_entries,
    get_out_of_range_values,
    bitmap_words_sql,
)
from cardloom.operators.stacking import stack_rows
from cardloom.operators.statistics import (
    TIME_SPAN,
    DerivedStatistic,
    DistinctCount,
    Feature,
    Spec,
    features_of,
)
from cardloom.operators.summaries import MergeableSummary, finalize_statistic_sql
from cardloom.operators.two_level import CROSS_PERIOD_STATISTICS, period_spec
from cardloom.plans.presets import MONTHLY_MEASURES, ROW_COUNT
from cardloom.schemas import CARD_KEY

APPROVAL_RATE = "authorized_flag_mean"
PROFILE_TABLES = ("authorized", "history")

# Table name and column prefix of each profile, keyed by `authorized_flag` value.
_TABLE_BY_FLAG = dict(zip((1, 0), PROFILE_TABLES, strict=True))
_PREFIX_BY_FLAG = {0: "hist_", 1: "auth_"}
_PROFILE_KEY = [CARD_KEY, "authorized_flag"]
# Sentinel `_field` value that identifies monthly rows when they are stacked with visit rows.
_MONTH_FIELD = -1


class HistorySummary:
    """Aggregates prepared purchases into summaries and derives a profile `spec`'s features from them."""

    def __init__(self, spec: Spec) -> None:
        self._features = features_of(spec)
        self._distinct = [
            f for f in self._features if isinstance(f.statistic, DistinctCount)
        ]
        self.totals = MergeableSummary([CARD_KEY, "flag"], self._mergeable_spec())
        self.months = MergeableSummary(
            [CARD_KEY, "month_lag"], period_spec(MONTHLY_MEASURES)
        )
        self.visit_counts = MergeableSummary(
            [CARD_KEY],
            {
                p + f.field: ["size"]
                for p in _PREFIX_BY_FLAG.values()
                for f in self._distinct
            },
        )

    def totals_of(self, df: DataFrame) -> DataFrame:
        """Compute the `totals` summary per card and approval flag."""
        bitmap_exprs = [
            f"{sql} AS {name}"
            for f in self._distinct
            for name, sql in _bitmap_fields(f).items()
        ]
        return self.totals.of(
            df.selectExpr("*", "coalesce(authorized_flag, -1) AS flag", *bitmap_exprs)
        )

    def months_of(self, df: DataFrame) -> DataFrame:
        """Compute the `months` summary of approved purchases per card and `month_lag`."""
        return self.months.of(df.filter("authorized_flag = 1"))

    def visits_of(self, df: DataFrame) -> DataFrame:
        """Return the visits: distinct values not covered by the bitmaps, per card and approval flag."""
        return get_out_of_range_values(
            drop_missing(df, _PROFILE_KEY), _PROFILE_KEY, self._distinct
        )

    def count_visits(self, visits: DataFrame) -> DataFrame:
        """Compute the `visit_counts` summary per card."""
        return visits.groupBy(CARD_KEY).agg(*self._counts_of_visits())

    def table_columns(self) -> dict[str, list[str]]:
        """Map each output table name to its feature columns."""
        profile_columns = [ROW_COUNT, *(feature.name for feature in self._features)]
        monthly_columns = ["month_lag", *self.months.formulas()]
        return {
            "auth_mean": [APPROVAL_RATE],
            "authorized": [_PREFIX_BY_FLAG[1] + name for name in profile_columns],
            "final_group": [
                f"{name}_{stat}"
                for name in monthly_columns
                for stat in CROSS_PERIOD_STATISTICS
            ],
            "history": [_PREFIX_BY_FLAG[0] + name for name in profile_columns],
        }

    def features(
        self, totals: DataFrame, months: DataFrame, visit_counts: DataFrame
    ) -> DataFrame:
        """Compute all `table_columns` from stored summaries, with one row per card."""
        monthly_features = months.groupBy(CARD_KEY).agg(
            *self._across_months("month_lag", "true")
        )
        return self._finish(totals, monthly_features, visit_counts)

    def features_of(self, df: DataFrame) -> DataFrame:
        """Compute `features` from purchases in two scans: one for totals, one for months and visits."""
        month_entry = {
            "_field": f"if(authorized_flag = 1 AND month_lag IS NOT NULL, {_MONTH_FIELD}, NULL)",
            "_lag": "month_lag",
            **{measure: measure for measure in MONTHLY_MEASURES},
        }
        stacked = drop_missing(df, _PROFILE_KEY).select(
            *_PROFILE_KEY,
            stack_rows([month_entry, *build_out_of_range_entries(df, self._distinct)]),
        )
        cross_month_aggs = self._across_months("_lag", f"_field = {_MONTH_FIELD}")
        card_aggregates = (
            stacked.filter("_field IS NOT NULL")
            .groupBy(stacked.drop(*MONTHLY_MEASURES).columns)
            .agg(*self.months.aggregates())
            .groupBy(CARD_KEY)
            .agg(*self._counts_of_visits(), *cross_month_aggs)
        )
        return self._finish(self.totals_of(df), card_aggregates)

    def profiles_of(self, df: DataFrame) -> DataFrame:
        """Compute a profile per card and `flag`. The visit count join reuses the totals' partitioning."""
        keys = list(self.totals.keys)
        count_exprs = (
            f"count_if(_field = {i}) AS {f.field}_size"
            for i, f in enumerate(self._distinct)
        )
        visits = self.visits_of(df).withColumnRenamed("authorized_flag", "flag")
        visit_counts = visits.groupBy(keys).agg(*map(F.expr, count_exprs))
        feature_exprs = (
            _feature_column(feature, "").alias(feature.name)
            for feature in self._features
        )
        joined = self.totals_of(df).join(visit_counts, keys, "left")
        return joined.select(
            *keys, F.col(f"{CARD_KEY}_size").alias(ROW_COUNT), *feature_exprs
        )

    def monthly_features_of(self, df: DataFrame) -> DataFrame:
        """Compute statistics across months for cards with at least one monthly summary."""
        # Repartition first: a card's few monthly rows are spread across tasks, so map-side
        # aggregation would only widen the rows without reducing their number.
        months = self.months_of(df).repartition(CARD_KEY)
        return months.groupBy(CARD_KEY).agg(*self._across_months("month_lag", "true"))

    def _counts_of_visits(self) -> list[Column]:
        return [
            F.expr(
                f"count_if(authorized_flag = {flag} AND _field = {i}) AS {prefix}{f.field}_size"
            )
            for flag, prefix in _PREFIX_BY_FLAG.items()
            for i, f in enumerate(self._distinct)
        ]

    def _across_months(self, lag_column: str, month_predicate: str) -> list[Column]:
        return [
            F.expr(
                f"{statistic}(if({month_predicate}, {sql}, NULL)) AS {name}_{statistic}"
            )
            for name, sql in {"month_lag": lag_column, **self.months.formulas()}.items()
            for statistic in CROSS_PERIOD_STATISTICS
        ]

    def _finish(self, totals: DataFrame, *card_aggregates: DataFrame) -> DataFrame:
        """Pivot approved and declined totals, join the per-card aggregates, and compute the profiles."""
        summary_columns = totals.drop(*self.totals.keys).columns
        pivot_exprs = [
            F.expr(f"max(if(flag = {flag}, {name}, NULL)) AS {prefix}{name}")
            for flag, prefix in _PREFIX_BY_FLAG.items()
            for name in summary_columns
        ]
        cards = totals.groupBy(CARD_KEY).agg(*pivot_exprs)
        for table in card_aggregates:
            cards = cards.join(table, CARD_KEY, "left")

        row_counts = {
            p + ROW_COUNT: F.col(f"{p}{CARD_KEY}_size")
            for p in _PREFIX_BY_FLAG.values()
        }
        declined, approved = map(F.zeroifnull, row_counts.values())
        feature_exprs = {
            APPROVAL_RATE: F.try_divide(approved, approved + declined),
            **row_counts,
        }
        feature_exprs |= {
            p + f.name: _feature_column(f, p)
            for p in _PREFIX_BY_FLAG.values()
            for f in self._features
        }
        names = [name for columns in self.table_columns().values() for name in columns]
        return cards.select(
            CARD_KEY, *(feature_exprs.get(name, name) for name in names)
        ).toDF(CARD_KEY, *names)

    def _mergeable_spec(self) -> dict[str, list[str]]:
        required_stats = defaultdict(list, {CARD_KEY: ["size"]})
        for feature in self._features:
            if feature in self._distinct:
                required_stats.update(dict.fromkeys(_bitmap_fields(feature), ["bits"]))
            elif feature.statistic in TIME_SPAN:
                required_stats[feature.field] += ["min", "max"]
            else:
                required_stats[feature.field] += [
                    dependency.statistic.name for dependency in feature.ingredients()
                ]
        return {
            field: list(dict.fromkeys(names)) for field, names in required_stats.items()
        }


def split_profiles(profiles: DataFrame) -> dict[str, DataFrame]:
    """Split stored profiles, keyed by card and flag, into the `PROFILE_TABLES`."""
    by_flag = {
        flag: profiles.filter(F.col("flag") == flag).drop("flag")
        for flag in _TABLE_BY_FLAG
    }
    return {
        _TABLE_BY_FLAG[flag]: prefix_columns(df, _PREFIX_BY_FLAG[flag], [CARD_KEY])
        for flag, df in by_flag.items()
    }


def _bitmap_fields(feature: Feature) -> dict[str, str]:
    """Return the name and SQL of each bitmap column that tracks a distinct count's in-range codes."""
    word_exprs = bitmap_words_sql(feature.field, feature.statistic.usual)
    return {f"{feature.field}_{i}": sql for i, sql in enumerate(word_exprs)}


def _feature_column(feature: Feature, prefix: str) -> Column:
    """Build a profile feature's expression from the totals and visit count columns with `prefix`."""
    field = prefix + feature.field
    statistic = feature.statistic
    if isinstance(statistic, DistinctCount):
        bit_counts = (
            f"bit_count({prefix}{name}_bits)" for name in _bitmap_fields(feature)
        )
        count_sql = " + ".join([f"zeroifnull({field}_size)", *bit_counts])
        return F.expr(f"if({prefix}{CARD_KEY}_size > 0, {count_sql}, NULL)")
    if statistic in TIME_SPAN:
        min_epoch, max_epoch = (
            epoch_seconds(F.col(f"{field}_{stat}")) for stat in ("min", "max")
        )
        return {"ptp": max_epoch - min_epoch, "min": min_epoch, "max": max_epoch}[
            statistic.name
        ]
    if isinstance(statistic, DerivedStatistic):
        substitutions = {
            name: finalize_statistic_sql(field, name) for name in statistic.placeholders
        }
        return F.expr(statistic.formula.format(**substitutions))
    return F.expr(finalize_statistic_sql(field, statistic.name))
