"""Model reports: error metrics, feature importance, feature screening and a naive baseline."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.names import column, quoted
from cardloom.model.boosting import BoostedModel
from cardloom.operators.cleaning import drop_missing, nans_to_nulls
from cardloom.operators.joins import choose_join_strategy
from cardloom.operators.ranking import semi_join_top
from cardloom.operators.stacking import literal_table
from cardloom.workspace import checkpoint

# A standard deviation below this is rounding noise, so the correlation is reported as null.
NEGLIGIBLE_SPREAD = 1e-9


def rmse(label: str = "label", prediction: str = "prediction") -> Column:
    """Compute the root mean squared error over all rows that have a label and a prediction."""
    return F.sqrt(F.avg((column(prediction) - column(label)) ** 2))


def build_error_report(
    scored_df: DataFrame, fold_col: str, stratum_col: str, count_col: str
) -> DataFrame:
    """Report mean error and RMSE per fold and stratum, with the pooled RMSE and label stddev."""
    class_counts_df = scored_df.groupBy(stratum_col).agg(
        F.count("*").alias("class_count")
    )
    return (
        scored_df.groupBy(fold_col, stratum_col)
        .agg(
            F.count("*").alias(count_col),
            F.avg(F.col("prediction") - F.col("label")).alias("mean_error"),
            rmse().alias("rmse"),
        )
        .join(class_counts_df, stratum_col)
        .select(
            fold_col,
            stratum_col,
            count_col,
            "class_count",
            "mean_error",
            "rmse",
            scored_df.agg(rmse()).scalar().alias("pooled_rmse"),
            scored_df.agg(F.stddev_pop("label")).scalar().alias("baseline_rmse"),
        )
    )


def compute_fold_importance(
    spark: SparkSession, models: Mapping[int, BoostedModel]
) -> DataFrame:
    """Return the split count (`importance`) per feature and fold, with each fold's total."""
    rows = []
    for fold, model in models.items():
        split_counts = model.split_counts()
        total = sum(split_counts.values())
        rows += [
            (feature, fold, count, total) for feature, count in split_counts.items()
        ]
    schema = "feature string, fold bigint, importance bigint, fold_splits bigint"
    return literal_table(spark, rows, schema)


def mean_importance(importance_df: DataFrame) -> DataFrame:
    """Average each feature's importance across folds."""
    return importance_df.groupBy("feature").agg(
        F.avg("importance").alias("mean_importance")
    )


def get_top_importances(importance_df: DataFrame, top_k: int = 1_000) -> DataFrame:
    """Return per-fold rows for the `top_k` features, with mean importance and `feature_position`."""
    means_df = mean_importance(importance_df)
    return semi_join_top(
        importance_df, means_df, "mean_importance", "feature", top_k, "feature_position"
    )


def screen_features(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute each feature's null count, summary statistics and label correlation on labelled rows.

    Features are unpivoted into one column, so hundreds of them need only one small aggregation.
    """
    feature_array = F.expr(
        f"array({', '.join(f'double({quoted(name)})' for name in features)})"
    )
    labelled_df = drop_missing(nans_to_nulls(df, [label]), [label])
    long_df = nans_to_nulls(
        labelled_df.select(label, F.posexplode(feature_array).alias("_index", "_value"))
    )
    value = F.col("_value")
    stddev = F.stddev_samp(value)
    label_stddev = F.stddev_samp(F.when(value.isNotNull(), column(label)))
    correlation = F.when(
        F.least(stddev, label_stddev) >= NEGLIGIBLE_SPREAD,
        F.covar_samp(value, label) / (stddev * label_stddev),
    )
    stats_df = long_df.groupBy("_index").agg(
        F.count(value).alias("non_null_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
        stddev.alias("std_value"),
        correlation.alias(f"{label}_correlation"),
    )
    names_df = literal_table(
        labelled_df.sparkSession, [*enumerate(features)], "_index int, feature string"
    )
    report_df = names_df.join(stats_df, "_index", "left").drop("_index")
    return report_df.fillna(0, ["non_null_count", "null_count"])


def predict_peer_mean(
    df: DataFrame, group_cols: Sequence[str], label: str
) -> DataFrame:
    """Add the leave-one-out mean label of each row's group as `prediction`.

    Grouping is null-safe. Rows with no labelled peers fall back to the global leave-one-out mean.
    """
    keyed_df = nans_to_nulls(df, [label]).withColumn("_peers", F.struct(*group_cols))
    row_label = column(label)
    totals_df = checkpoint(
        keyed_df.groupBy("_peers").agg(
            F.sum(row_label).alias("_sum"), F.count(row_label).alias("_count")
        )
    )
    global_totals = totals_df.agg(
        F.zeroifnull(F.sum("_sum")), F.zeroifnull(F.sum("_count"))
    ).first()

    def leave_one_out_mean(total: Column, count: Column) -> Column:
        return F.try_divide(
            total - F.zeroifnull(row_label), count - row_label.isNotNull().cast("int")
        )

    prediction = F.coalesce(
        leave_one_out_mean(F.col("_sum"), F.col("_count")),
        leave_one_out_mean(*map(F.lit, global_totals)),
    )
    joined_df = choose_join_strategy(totals_df)(keyed_df, totals_df, ["_peers"])
    return joined_df.select(*map(quoted, df.columns), prediction.alias("prediction"))
