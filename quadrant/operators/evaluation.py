"""Evaluation of binary classifiers from rows of ``actual``, ``prediction`` and ``score``.

``by`` lists the columns that identify a model. Rows are first aggregated per distinct score, so ties
collapse to one row, and the counts are ranked without sorting a whole model in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrant.functions import metrics
from quadrant.functions.numbers import is_finite
from quadrant.operators.ordering import (
    OrderedGroups,
    ChunkedWindowFunction,
    running_sum,
    total,
    with_bucket_index,
)
from quadrant.operators.quantiles import compute_bin_edges
from quadrant.operators.skew import broadcast_or_salt

SCORE_BINS = 512
_MAX_BROADCAST_MODELS = 5000


def filter_known_classes(predictions: DataFrame) -> DataFrame:
    return predictions.where("actual IN (0, 1) AND prediction IN (0, 1)")


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep the rows with known classes and a finite score."""
    return filter_known_classes(predictions).where(is_finite("score"))


def evaluate(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the confusion counts, and ``roc, accuracy, kappa, recall, f1`` as percentages."""
    return _compute_totals(predictions, by).select(
        *by,
        *metrics.CONFUSION_CELLS,
        metrics.roc_auc().percent().alias("roc"),
        metrics.accuracy().percent().alias("accuracy"),
        metrics.kappa().percent().alias("kappa"),
        metrics.recall().percent().alias("recall"),
        metrics.f1().percent().alias("f1"),
    )


def evaluate_slices(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``n_rows, n_positive`` and the fractions ``accuracy, recall, auc`` for each slice."""
    return _compute_totals(predictions, by).select(
        *by,
        F.expr("tn + fp + fn + tp").alias("n_rows"),
        F.expr("tp + fn").alias("n_positive"),
        metrics.accuracy().fraction().alias("accuracy"),
        metrics.recall().fraction().alias("recall"),
        metrics.roc_auc().fraction().alias("auc"),
    )


def roc_curve(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``threshold, tp, fp, tpr, fpr`` at each distinct score."""
    ranked = _cumulative_counts(
        predictions,
        by,
        n_positive=total(F.col("positives")),
        n_negative=total(F.col("negatives")),
    )
    return ranked.selectExpr(
        *by,
        "score AS threshold",
        "positives_reached AS tp",
        "negatives_reached AS fp",
        "try_divide(positives_reached, n_positive) AS tpr",
        "try_divide(negatives_reached, n_negative) AS fpr",
    )


def find_best_threshold(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the highest threshold that maximises F1, and the F1 of the current predictions."""
    ranked = _cumulative_counts(predictions, by, n_positive=total(F.col("positives")))
    candidate = F.expr(
        """struct(2 * positives_reached / (positives_reached + negatives_reached + n_positive)
                      AS f1,
                  score AS threshold, positives_reached AS tp, negatives_reached AS fp,
                  n_positive - positives_reached AS fn)"""
    )
    by_model = ranked.where("n_positive > 0").groupBy(*by)
    return by_model.agg(F.max(candidate).alias("best"), *_confusion_sums()).select(
        *by,
        *(f"best.{name}" for name in ("threshold", "tp", "fp", "fn", "f1")),
        metrics.f1().fraction().alias("current_f1"),
    )


def approximate_roc_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_positive, n_negative, auc`` in two scans, without shuffling or sorting scores.

    Bin edges are quantiles of the positive-class scores. Each edge value gets its own bin, so ties
    there are exact. Only pairs in the same bin between two edges are approximated, as ties, and such
    a bin holds about 0.2 percent of the positives. So the error stays below 0.002 for any scores.
    """
    df = filter_valid_predictions(predictions)
    bin_edges = compute_bin_edges(df.where("actual = 1"), by, "score", SCORE_BINS)
    df = broadcast_or_salt(df, bin_edges, by, df.columns, "left", _MAX_BROADCAST_MODELS)
    bins = (
        with_bucket_index(df, "passed", "score", "cuts", SCORE_BINS - 1)
        .groupBy(
            *by,
            F.expr("2 * passed - int(get(cuts, passed - 1) <=> score)").alias("bin"),
        )
        .agg(*metrics.confusion_counts())
        .withColumns(_class_counts())
    )
    window = Window.partitionBy(*by).orderBy(F.desc("bin"))
    ranked = bins.withColumn("positives_reached", F.sum("positives").over(window))
    return _aggregate_counts(ranked, by).select(
        *by,
        F.expr("tp + fn").alias("n_positive"),
        F.expr("tn + fp").alias("n_negative"),
        metrics.roc_auc().fraction().alias("auc"),
    )


def agreement(
    predictions: DataFrame, scenario_col: str, model_col: str, item_col: str
) -> DataFrame:
    """Count the common items that both, one or neither model gets right, per scenario and pair.

    To avoid a self-join, each item is reduced to its pattern of outcomes, one per model, and only
    the distinct patterns are exploded into model pairs.
    """
    outcome = F.struct(
        F.col(model_col).alias("model"),
        F.expr("prediction = 1").alias("positive"),
        F.expr("prediction = actual").alias("correct"),
    )
    patterns = (
        filter_known_classes(predictions)
        .groupBy(scenario_col, item_col)
        .agg(F.sort_array(F.collect_set(outcome)).alias("verdicts"))
        .groupBy(scenario_col, "verdicts")
        .agg(F.count("*").alias("n"))
    )
    pairs = patterns.select(
        "*", F.posexplode("verdicts").alias("place", "a")
    ).selectExpr(
        scenario_col,
        "n",
        "a",
        "explode(slice(verdicts, place + 2, size(verdicts))) AS b",
    )

    def count_items(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, n, 0))")

    return pairs.groupBy(
        scenario_col,
        F.col("a.model").alias("model_a"),
        F.col("b.model").alias("model_b"),
    ).agg(
        F.sum("n").alias("n_objects"),
        count_items("a.correct AND b.correct").alias("both_right"),
        count_items("a.correct AND NOT b.correct").alias("only_a_right"),
        count_items("NOT a.correct AND b.correct").alias("only_b_right"),
        count_items("NOT a.correct AND NOT b.correct").alias("both_wrong"),
        (count_items("a.positive = b.positive") / F.sum("n")).alias("agreement"),
    )


def rank_models(results: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Rank one row per ``(scenario, model)`` on every metric, overall and within its scenario."""
    unpivoted = results.unpivot(
        ["scenario", "model"], list(metric_names), "metric", "metric_value"
    )

    def rank_within(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc_nulls_last("metric_value")
        )
        return F.when(F.col("metric_value").isNotNull(), F.rank().over(window))

    return unpivoted.withColumns(
        {
            "overall_rank": rank_within("metric"),
            "scenario_rank": rank_within("metric", "scenario"),
        }
    )


def _cumulative_counts(
    predictions: DataFrame, by: Sequence[str], **extra_cols: ChunkedWindowFunction
) -> DataFrame:
    """Return counts per score, with the cumulative positives and negatives at or above it."""
    counts = (
        filter_valid_predictions(predictions)
        .groupBy(*by, "score")
        .agg(*metrics.confusion_counts())
    )
    ordered = OrderedGroups.of(counts, by, order=[-F.col("score")], like=predictions)
    cumulative = {
        f"{name}_reached": running_sum(F.col(name))
        for name in ("positives", "negatives")
    }
    return ordered.assign(**_class_counts()).scan(**cumulative, **extra_cols).rows()


def _compute_totals(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    return _aggregate_counts(_cumulative_counts(predictions, by), by)


def _aggregate_counts(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    twice_u_statistic = F.expr(
        "sum(double(negatives) * (2 * positives_reached - positives))"
    )
    return ranked.groupBy(*by).agg(
        *_confusion_sums(), twice_u_statistic.alias("half_wins")
    )


def _class_counts() -> dict[str, Column]:
    return {"positives": F.expr("tp + fn"), "negatives": F.expr("tn + fp")}


def _confusion_sums() -> list[Column]:
    return [F.sum(cell).alias(cell) for cell in metrics.CONFUSION_CELLS]
