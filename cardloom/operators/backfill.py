"""Point-in-time aggregates for multiple cutoff dates, without a separate scan per date."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions.names import column
from cardloom.functions.temporal import timestamp_ntz_literal
from cardloom.operators.aggregation import aggregate_by_spec, group_size
from cardloom.operators.summaries import MergeableSummary

_STEP_COLUMN = "_step"


def aggregate_as_of(
    df: DataFrame,
    key: str,
    time_col: str,
    cutoffs: Sequence[date],
    spec: Mapping[str, Sequence[str]],
    distinct_fields: Sequence[str] = (),
) -> DataFrame:
    """Compute statistics per cutoff (`as_of`) and key over rows dated strictly before the cutoff.

    `spec` lists mergeable statistics, and each of `distinct_fields` gets an exact `_nunique`.
    Each row is aggregated once, in its step (the interval between two cutoffs), and each distinct
    value is counted in the step where it first appears. Only these summaries are accumulated.
    """
    cutoff_dates = sorted(set(cutoffs))
    step = F.coalesce(
        *(
            F.when(column(time_col) < timestamp_ntz_literal(cutoff), i)
            for i, cutoff in enumerate(cutoff_dates)
        )
    )
    binned_df = df.filter(
        column(time_col) < timestamp_ntz_literal(cutoff_dates[-1])
    ).withColumn(_STEP_COLUMN, step)

    summary = MergeableSummary([key, _STEP_COLUMN], spec)
    steps_df = summary.of(binned_df)
    for field in distinct_fields:
        first_seen_df = aggregate_by_spec(
            binned_df, [key, field], {_STEP_COLUMN: ["min"]}
        ).toDF(key, field, _STEP_COLUMN)
        new_value_counts_df = group_size(first_seen_df, summary.keys, f"_new_{field}")
        steps_df = steps_df.join(new_value_counts_df, summary.keys, "left")

    window = Window.partitionBy(key).orderBy(_STEP_COLUMN)
    cumulative_df = summary.accumulate(steps_df, _STEP_COLUMN).select(
        key,
        *summary.finished(),
        *(
            F.zeroifnull(F.sum(f"_new_{f}").over(window)).alias(f"{f}_nunique")
            for f in distinct_fields
        ),
        # Forward-fill each step's statistics until the key's next non-empty step.
        F.sequence(
            _STEP_COLUMN,
            F.lead(_STEP_COLUMN, default=len(cutoff_dates)).over(window) - 1,
        ).alias("_steps"),
    )
    as_of = F.get(
        F.lit([cutoff.isoformat() for cutoff in cutoff_dates]).cast("array<date>"),
        _STEP_COLUMN,
    )
    return (
        cumulative_df.withColumn(_STEP_COLUMN, F.explode("_steps"))
        .select(as_of.alias("as_of"), "*")
        .drop(_STEP_COLUMN, "_steps")
    )
