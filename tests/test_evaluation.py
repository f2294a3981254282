import os

import numpy as np
import pyarrow as pa
import pytest

from quadrant.functions import metrics
from quadrant.operators.evaluation import approximate_roc_auc, evaluate_slices, evaluate
from quadrant.queries.evaluation import MODEL_KEYS, auc_approx, model_leaderboard
from quadrant.sources.tables import read_table, create_local_dataframe
from tests.compare import assert_rows_equal, reference_roc_auc
from tests.odd_rows import write_tables

SCHEMA = "scenario string, model string, actual double, score double, prediction double"
WORKED_EXAMPLE = [
    (1, 0.9, 1),
    (1, 0.6, 1),
    (1, 0.4, 0),
    (0, 0.6, 1),
    (0, 0.1, 0),
    (0, 0.2, 0),
]


def predictions(spark, rows):
    return create_local_dataframe(
        spark, [("plain", "tree", *row) for row in rows], SCHEMA
    )


def test_metrics_match_worked_example(spark):
    metrics_df = evaluate(predictions(spark, WORKED_EXAMPLE), ["model"])
    assert_rows_equal(
        metrics_df, [("tree", 2, 1, 1, 2, 83.333, 66.667, 33.333, 66.667, 66.667)]
    )


def test_undefined_metrics_are_null_for_single_class(spark):
    metrics_df = evaluate(predictions(spark, [(0, 0.2, 0), (0, 0.3, 0)]), ["model"])
    assert_rows_equal(metrics_df, [("tree", 2, 0, 0, 0, None, 100, None, None, None)])


def test_kappa_does_not_overflow_on_large_counts(spark):
    confusion_counts = [(4 * 10**12, 10**12, 10**12, 4 * 10**12)]
    counts_df = create_local_dataframe(
        spark, confusion_counts, "tn bigint, fp bigint, fn bigint, tp bigint"
    )
    assert_rows_equal(counts_df.select(metrics.kappa().percent()), [[60]])


def test_names_exceeding_path_limit_round_trip(spark, tmp_path):
    names = [("plain", "ж" * 42), ("s" * 300, "tree"), ("odd.csv", "part-1")]
    tables_dir = write_tables(
        tmp_path, scored_objects=[(1, 1, *name, 1.0, 0.9, 1.0) for name in names]
    )
    assert_rows_equal(
        model_leaderboard(spark, tables_dir).select(*MODEL_KEYS).distinct(), names
    )


def test_approximate_roc_auc_is_accurate_across_score_distributions(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(20_000) < 0.2).astype(float)
    signal = rng.normal(labels)
    scores = {
        "huge range": np.exp(60 * signal),
        "narrow with an outlier": np.append(0.5 + 1e-12 * signal[1:], 1e300),
        "mostly tied": signal.clip(1),
        "negatives in a sliver": np.where(labels, signal, 1 + 1e-9 * signal),
    }
    table = pa.concat_tables(
        pa.table(
            {
                "model": [name] * len(score),
                "actual": labels,
                "prediction": labels,
                "score": score,
            }
        )
        for name, score in scores.items()
    )
    auc_rows = approximate_roc_auc(spark.createDataFrame(table), ["model"]).collect()
    expected = {
        name: reference_roc_auc(labels, score) for name, score in scores.items()
    }
    assert {row.model: row.auc for row in auc_rows} == pytest.approx(
        expected, abs=0.002
    )


def test_approximate_roc_auc_on_edge_case_rows(spark, odd_tables):
    exact_rows = evaluate_slices(
        read_table(spark, odd_tables, "scored_objects"), MODEL_KEYS
    ).collect()
    expected = {
        (*row[:2], row.n_positive, row.n_rows - row.n_positive): row.auc
        for row in exact_rows
    }
    actual = {row[:4]: row.auc for row in auc_approx(spark, odd_tables).collect()}
    assert actual == pytest.approx(expected, abs=0.002)
