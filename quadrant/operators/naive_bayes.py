"""Closed-form multinomial naive Bayes, trained for all smoothing values in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrant.functions.sql import double, quoted
from quadrant.operators.classifiers import with_prediction
from quadrant.operators.profiling import column_name, unpivot_columns


def fit(
    train_df: DataFrame, feature_cols: Sequence[str], smoothing_values: Sequence[float]
) -> DataFrame:
    """Return ``(smoothing, label, feature, log_prior, log_likelihood)`` for non-negative features."""
    sums_df = (
        unpivot_columns(train_df, feature_cols, keep=["label"])
        .groupBy("label", "column_no")
        .agg(F.count("*").alias("n"), F.sum("value").alias("mass"))
        .withColumn(
            "smoothing", F.explode(F.lit([float(value) for value in smoothing_values]))
        )
    )

    def smoothed_log_prob(count_col: str, partition_col: str) -> Column:
        smoothed = F.col(count_col) + F.col("smoothing")
        return F.log(
            smoothed
            / F.sum(smoothed).over(Window.partitionBy("smoothing", partition_col))
        )

    return sums_df.repartition("smoothing").select(
        "smoothing",
        "label",
        column_name(feature_cols).alias("feature"),
        smoothed_log_prob("n", partition_col="column_no").alias("log_prior"),
        smoothed_log_prob("mass", partition_col="label").alias("log_likelihood"),
    )


def score(df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``probability`` and ``prediction`` using a single model from ``fit``.

    Returns no rows if the model is empty.
    """
    model_rows = model_df.collect()
    log_priors = {row.label: row.log_prior for row in model_rows}
    if len(log_priors) < 2:
        return with_prediction(df, F.lit(max(log_priors, default=0.0))).where(
            F.lit(bool(log_priors))
        )
    log_likelihoods = {
        (row.label, row.feature): row.log_likelihood for row in model_rows
    }
    terms = [
        f"{quoted(name)} * {double(log_likelihoods[1, name] - log_likelihoods[0, name])}"
        for name in sorted({row.feature for row in model_rows})
    ]
    log_odds = " + ".join([double(log_priors[1] - log_priors[0]), *terms])
    return with_prediction(df, F.expr(f"1 / (1 + exp(-({log_odds})))"))
