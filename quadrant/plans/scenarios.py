"""A resumable comparison of scalers and models with default hyperparameters."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.concurrency import map_concurrently
from quadrant.functions.metrics import CONFUSION_CELLS
from quadrant.operators.cleaning import filter_valid_rows, with_label
from quadrant.operators.correlation import correlate
from quadrant.operators.splitting import hash_split, held_out_rows, train_rows
from quadrant.operators.training import TrainingSet
from quadrant.plans.classification import (
    SCENARIOS,
    TUNED_MODELS,
    held_out_metrics,
    scenario_named,
)
from quadrant.plans.features import uncorrelated_features
from quadrant.schemas import SKY, CatalogLayout
from quadrant.sources.results import (
    METRIC_FIELDS,
    METRICS_SCHEMA,
    scan_results,
    write_results,
)
from quadrant.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

RESULT_SCHEMA = f"n_features int, n_train bigint, n_test bigint, {METRICS_SCHEMA}"


def run_scenarios(
    catalog: DataFrame,
    results_folder: str,
    scenarios: Sequence[str] = tuple(SCENARIOS),
    models: Sequence[str] = TUNED_MODELS,
    layout: CatalogLayout = SKY,
) -> DataFrame:
    """Train and evaluate each model in every compatible scenario; return the saved results.

    Each result is written to ``<scenario>/<model>.csv`` as soon as it is ready, with the five
    leaderboard metrics. Completed results are skipped, so a resumed run only computes the missing
    ones. The data is split by key hash to keep runs comparable.
    """
    spark = catalog.sparkSession
    df = hash_split(with_label(filter_valid_rows(catalog, layout), layout), layout.key)

    def read_results() -> DataFrame:
        complete_df, _ = scan_results(
            spark, results_folder, RESULT_SCHEMA, needs_line_end=True
        )
        results_df = complete_df.withColumnsRenamed(METRIC_FIELDS)
        return results_df.where(
            F.col("scenario").isin(*scenarios) & F.col("model").isin(*models)
        )

    completed = {(row.scenario, row.model) for row in read_results().collect()}
    pending = {
        name: [
            m
            for m in models
            if scenario_named(name).suits(m) and (name, m) not in completed
        ]
        for name in scenarios
    }
    logger.info("%d results are complete; still to run: %s", len(completed), pending)
    map_concurrently(
        spark,
        lambda name: _run_scenario(
            df, layout.measurements, name, pending[name], results_folder
        ),
        [name for name in pending if pending[name]],
    )
    return read_results()


def _run_scenario(
    df: DataFrame,
    features: Sequence[str],
    name: str,
    models: Sequence[str],
    results_folder: str,
) -> None:
    scenario = scenario_named(name)
    if scenario.drops_correlated:
        features = uncorrelated_features(correlate(df, features))
    scaled = scenario.fit_scaler(df, features).apply(df)

    with TrainingSet(train_rows(scaled), features) as training:

        def run_model(model: str) -> None:
            metrics = held_out_metrics(training.train(model), held_out_rows(scaled))
            sizes = (
                len(features),
                training.size(),
                sum(metrics[cell] for cell in CONFUSION_CELLS),
            )
            values = (*sizes, *(metrics[metric] for metric in METRIC_FIELDS.values()))
            schema = f"scenario string, model string, {RESULT_SCHEMA}"
            result = create_local_dataframe(
                training.spark, [(name, model, *values)], schema
            )
            write_results(
                result, results_folder, {field: field for field in result.columns[2:]}
            )

        map_concurrently(training.spark, run_model, models)
