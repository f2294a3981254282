"""Model evaluation queries over the predictions in ``scored_objects``."""

from pyspark.sql import DataFrame, SparkSession

from quadrant.operators import evaluation
from quadrant.plans.evaluation import evaluate_models, leaderboard
from quadrant.sources.tables import read_table, stream_table
from quadrant.sources.workspace import output_path
from quadrant.streaming.counters import ConfusionCounter

MODEL_KEYS = ("scenario", "model")

_VALID_PREDICTIONS_SQL = """
    SELECT * FROM scored_objects
    WHERE actual IN (0, 1) AND prediction IN (0, 1) AND isfinite(score)"""
_CONFUSION_COUNTS_SQL = """
    count(*) FILTER (actual = 0 AND prediction = 0) AS tn,
    count(*) FILTER (actual = 0 AND prediction = 1) AS fp,
    count(*) FILTER (actual = 1 AND prediction = 0) AS fn,
    count(*) FILTER (actual = 1 AND prediction = 1) AS tp"""


def _rank_sums_sql(keys: str) -> str:
    """Build SQL for confusion counts and twice the Mann-Whitney U from positive-class mid-ranks."""
    return f"""
        SELECT {keys}, {_CONFUSION_COUNTS_SQL},
               sum(double_rank) FILTER (actual = 1) - (tp + fn) * (tp + fn + 1) AS double_u
        FROM (SELECT *, 2 * rank() OVER (PARTITION BY {keys} ORDER BY score)
                        + count(*) OVER (PARTITION BY {keys}, score) - 1 AS double_rank
              FROM ({_VALID_PREDICTIONS_SQL}))
        GROUP BY {keys}"""


def _percent_sql(numerator: str, denominator: str) -> str:
    thousandths = f"(200000 * abs({numerator})::HUGEINT + {denominator}) // nullif(2 * ({denominator}), 0)"
    return f"sign({numerator}) * ({thousandths}) / 1000"


def _predictions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "scored_objects")


def evaluate_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Compute confusion counts and metrics, and write one metrics file per model."""
    return evaluate_models(_predictions(spark, tables), output_path(spark, "results"))


MODEL_METRICS_SQL = f"""
    SELECT scenario, model, tn, fp, fn, tp,
           {_percent_sql("double_u", "2 * (tp + fn) * (tn + fp)")} AS roc,
           {_percent_sql("tp + tn", "tn + fp + fn + tp")} AS accuracy,
           {_percent_sql("2 * (tp * tn - fp * fn)", "(tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)")}
               AS kappa,
           {_percent_sql("tp", "tp + fn")} AS recall,
           {_percent_sql("2 * tp", "2 * tp + fp + fn")} AS f1
    FROM ({_rank_sums_sql("scenario, model")})"""


def model_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Write the metrics files, read them all back and rank the models on every metric."""
    results_dir = output_path(spark, "results")
    evaluate_models(_predictions(spark, tables), results_dir)
    return leaderboard(spark, results_dir)


LEADERBOARD_SQL = f"""
    SELECT *,
           if(metric_value IS NULL, NULL,
              rank() OVER (PARTITION BY metric ORDER BY metric_value DESC))::INT AS overall_rank,
           if(metric_value IS NULL, NULL,
              rank() OVER (PARTITION BY metric, scenario ORDER BY metric_value DESC))::INT
               AS scenario_rank
    FROM (SELECT scenario, model,
                 unnest(['ROC', 'Precision', 'Kappa', 'Recall', 'F-Score']) AS metric,
                 unnest([roc, accuracy, kappa, recall, f1]) AS metric_value
          FROM ({MODEL_METRICS_SQL}))"""


def confusion_matrix_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Update each model's confusion matrix and accuracy from a stream of predictions."""
    counter = ConfusionCounter(spark, output_path(spark, "confusion-counter"))
    counter.catch_up(stream_table(spark, tables, "scored_objects"))
    return counter.read()


CONFUSION_MATRICES_SQL = f"""
    SELECT scenario, model, {_CONFUSION_COUNTS_SQL}, count(*) - tn - fp - fn - tp AS n_ignored,
           (tp + tn) / nullif(tn + fp + fn + tp, 0) AS accuracy
    FROM scored_objects GROUP BY scenario, model"""


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct score."""
    return evaluation.roc_curve(_predictions(spark, tables), MODEL_KEYS)


_THRESHOLDS_SQL = f"""
    SELECT DISTINCT scenario, model, score + 0 AS threshold,
           count(*) FILTER (actual = 1) OVER (whole ORDER BY score DESC) AS tp,
           count(*) FILTER (actual = 0) OVER (whole ORDER BY score DESC) AS fp,
           count(*) FILTER (actual = 1) OVER whole AS positives,
           count(*) FILTER (actual = 0) OVER whole AS negatives
    FROM ({_VALID_PREDICTIONS_SQL}) WINDOW whole AS (PARTITION BY scenario, model)"""

ROC_CURVES_SQL = f"""
    SELECT scenario, model, threshold, tp, fp,
           tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
    FROM ({_THRESHOLDS_SQL})"""


def best_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Return the threshold that maximizes each model's F1 score, along with its current F1."""
    return evaluation.find_best_threshold(_predictions(spark, tables), MODEL_KEYS)


BEST_THRESHOLDS_SQL = f"""
    SELECT scenario, model, threshold, t.tp, t.fp, positives - t.tp AS fn,
           2 * t.tp / (t.tp + t.fp + positives) AS f1,
           2 * now.tp / (2 * now.tp + now.fp + now.fn) AS current_f1
    FROM ({_THRESHOLDS_SQL}) t JOIN ({_rank_sums_sql("scenario, model")}) now USING (scenario, model)
    WHERE positives > 0
    QUALIFY row_number() OVER (PARTITION BY scenario, model ORDER BY f1 DESC, threshold DESC) = 1"""


def auc_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002 without sorting its scores."""
    return evaluation.approximate_roc_auc(_predictions(spark, tables), MODEL_KEYS)


def metrics_by_run(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate each model per scan run to identify observing conditions in which it fails."""
    return evaluation.evaluate_slices(_predictions(spark, tables), [*MODEL_KEYS, "run"])


METRICS_BY_RUN_SQL = f"""
    SELECT scenario, model, run, tn + fp + fn + tp AS n_rows, tp + fn AS n_positive,
           (tp + tn) / n_rows AS accuracy, tp / nullif(tp + fn, 0) AS recall,
           double_u / nullif(2 * (tp + fn) * (tn + fp), 0) AS auc
    FROM ({_rank_sums_sql("scenario, model, run")})"""


def model_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """For each model pair in a scenario, count objects where both, one or neither is correct."""
    return evaluation.agreement(
        _predictions(spark, tables), "scenario", "model", "objid"
    )


MODEL_AGREEMENT_SQL = """
    WITH verdicts AS (
        SELECT DISTINCT scenario, model, objid, prediction, prediction = actual AS correct
        FROM scored_objects WHERE actual IN (0, 1) AND prediction IN (0, 1))
    SELECT scenario, a.model AS model_a, b.model AS model_b, count(*) AS n_objects,
           count(*) FILTER (a.correct AND b.correct) AS both_right,
           count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
           count(*) FILTER (NOT a.correct AND b.correct) AS only_b_right,
           count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong,
           count(*) FILTER (a.prediction = b.prediction) / count(*) AS agreement
    FROM verdicts a JOIN verdicts b USING (scenario, objid)
    WHERE a.model < b.model GROUP BY ALL"""
