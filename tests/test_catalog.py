import ast
import logging
import math

import numpy as np
import pytest
from pyspark.ml.feature import MinMaxScaler, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quadrant.operators.cleaning import drop_sentinels, filter_valid_rows, with_label
from quadrant.operators.profiling import compute_quantile_cuts
from quadrant.operators.scaling import Scaler
from quadrant.queries import catalog
from quadrant.schemas import SKY
from quadrant.sources.tables import read_table, create_local_dataframe
from tests.compare import assert_rows_equal, to_rows, run_sql
from tests.odd_rows import NAN


@pytest.fixture
def objects(spark, odd_tables):
    return read_table(spark, odd_tables, "sky_objects")


def test_unknown_classes_are_labeled_positive_unless_strict(spark):
    classes_df = create_local_dataframe(
        spark, [("galaxy",), ("star",), (None,), ("GALAXY",)], "obj_type string"
    )
    assert to_rows(with_label(classes_df)) == [(0,), (1,), (1,), (1,)]
    assert to_rows(with_label(classes_df, strict=True)) == [
        (0,),
        (1,),
        (None,),
        (None,),
    ]


def test_sentinel_filter_drops_nulls_but_keeps_nan(spark):
    motions = [(-9999.0, 1.0), (None, -9999.0), (None, 1.0), (NAN, 2.0), (3.0, 4.0)]
    df = create_local_dataframe(spark, motions, "rowv double, colv double")
    assert_rows_equal(drop_sentinels(df), motions[3:])
    assert_rows_equal(drop_sentinels(df, keep_nulls=True), motions[2:])


@pytest.mark.parametrize("fit", [Scaler.standard, Scaler.min_max])
def test_scalers_match_spark_ml(objects, fit):
    valid_df = filter_valid_rows(objects)
    vectors_df = VectorAssembler(inputCols=SKY.measurements, outputCol="raw").transform(
        valid_df
    )
    scaler = StandardScaler(withMean=True) if fit == Scaler.standard else MinMaxScaler()
    expected_df = (
        scaler.setParams(inputCol="raw", outputCol="scaled")
        .fit(vectors_df)
        .transform(vectors_df)
    )
    result_df = (
        fit(valid_df, SKY.measurements)
        .apply(valid_df)
        .select("objid", F.array(*SKY.measurements))
    )
    assert_rows_equal(
        result_df,
        to_rows(expected_df.select("objid", vector_to_array(F.col("scaled")))),
    )


def test_pruning_leaves_no_strongly_correlated_pairs_and_rebuilds_vectors(
    spark, sample_tables, outputs
):
    objects_df = read_table(spark, sample_tables, "sky_objects")
    decisions = catalog.prune_correlated_features(spark, sample_tables).collect()
    pairs = [
        set(row[2:4])
        for row in to_rows(run_sql(catalog.STRONG_PAIRS_SQL, sample_tables))
    ]

    selected = [row.feature for row in decisions if row.kept]
    selected_cautious = {row.feature for row in decisions if row.kept_cautious}
    assert pairs and not any(
        pair <= set(selected) or pair <= selected_cautious for pair in pairs
    )
    assert all(
        {row.feature, row.dropped_with} in pairs for row in decisions if not row.kept
    )
    vectors_df = spark.read.parquet(f"{outputs}/*").select("features")
    assert_rows_equal(
        vectors_df,
        [[row] for row in to_rows(filter_valid_rows(objects_df).select(*selected))],
    )


def assert_cuts_within_quantile_tolerance(cuts_df, source_df):
    columns = {
        name: np.array(values)
        for name, values in source_df.toArrow().to_pydict().items()
    }
    cut_rows = sorted(to_rows(cuts_df))
    assert [row[:2] for row in cut_rows] == [
        (c, k) for c in sorted(columns) for k in range(1, 32)
    ]
    for feature, k, cut, n in cut_rows:
        values = columns[feature]
        assert n == len(values) and cut in values
        assert (values < cut).sum() <= n * (k / 32 + 0.001) + 1
        assert (values <= cut).sum() >= n * (k / 32 - 0.001) - 1


def test_quantile_cuts_on_edge_case_rows(spark, odd_tables, objects):
    cuts_df = catalog.measurement_quantiles_approx(spark, odd_tables)
    assert_cuts_within_quantile_tolerance(
        cuts_df, filter_valid_rows(objects).select(*SKY.measurements)
    )


def test_quantile_cuts_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "id AS rising", "floor(exp(id % 97 / 9)) AS tied"
    )
    assert_cuts_within_quantile_tolerance(compute_quantile_cuts(df, df.columns), df)


def test_random_split_is_unbiased_complete_and_deterministic(spark, larger_tables):
    split_df = catalog.random_split(spark, larger_tables)
    assert_rows_equal(split_df, to_rows(catalog.random_split(spark, larger_tables)))
    labeled_df = with_label(read_table(spark, larger_tables, "sky_objects"))
    assert_rows_equal(
        split_df.drop("split_name"),
        to_rows(labeled_df.select("objid", "camcol", "label")),
    )
    counts_df = split_df.cube("label", "camcol").agg(
        F.count("*"), F.expr("count_if(split_name = 'test')")
    )
    for *_, n, n_test in counts_df.collect():
        assert abs(n_test - 0.2 * n) <= 2 * math.sqrt(n) + 1
