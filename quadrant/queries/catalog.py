"""Profiling, cleaning, scaling and splitting the star/galaxy catalog in ``sky_objects``."""

from pyspark.sql import DataFrame, SparkSession

from quadrant.operators import cleaning, profiling, splitting
from quadrant.operators.correlation import correlate
from quadrant.operators.scaling import Scaler
from quadrant.plans import features
from quadrant.schemas import SKY
from quadrant.sources.tables import read_table
from quadrant.sources.workspace import output_path


def format_per_measurement(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(x=name) for name in SKY.measurements)


LABEL = "if(obj_type = 'galaxy', 0, 1)::DOUBLE"
DIGEST = "md5(objid || ':1701')"
IS_TRAIN = f"{DIGEST} < 'cccccccc'"
VALID_ROWS_SQL = f"""
    SELECT * FROM sky_objects
    WHERE rowv <> -9999 AND colv <> -9999 AND {format_per_measurement("isfinite({x})", " AND ")}"""


def _read_catalog(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sky_objects")


def catalog_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each column: data type, missing and invalid counts, and valid-value statistics."""
    return profiling.profile_columns(_read_catalog(spark, tables))


def _column_profile_sql(index: int, name: str, dtype: str) -> str:
    value = "NULL::DOUBLE" if dtype == "string" else f"{name}::DOUBLE"
    valid = f"if({dtype == 'double'} AND isfinite({value}) AND {value} <> -9999, {value}, NULL)"
    return f"""
        SELECT '{name}' AS column_name, {index} AS column_no, '{dtype}' AS data_type,
               count(*) AS n_rows, count(*) - count({name}) AS n_null,
               count(*) FILTER (isnan({value})) AS n_nan,
               count(*) FILTER (isinf({value})) AS n_infinite,
               count(*) FILTER ({value} = -9999) AS n_sentinel,
               min({valid}) AS min_value, max({valid}) AS max_value, avg({valid}) AS mean_value,
               stddev_samp({valid}) AS sd
        FROM sky_objects"""


COLUMN_PROFILES_SQL = " UNION ALL ".join(
    _column_profile_sql(index, *column)
    for index, column in enumerate(SKY.types.items())
)


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Return each raw class's label and row counts before and after the missing-value filter."""
    return profiling.class_balance(_read_catalog(spark, tables))


CLASS_BALANCE_SQL = f"""
    SELECT obj_type, {LABEL} AS label, count(*) AS n_rows, n_rows / sum(n_rows) OVER () AS share,
           count(*) FILTER (rowv <> -9999 AND colv <> -9999) AS n_kept
    FROM sky_objects GROUP BY obj_type"""


def catalog_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return a deterministic preview of the five objects with the lowest IDs."""
    return profiling.preview(_read_catalog(spark, tables), SKY.key)


FIRST_OBJECTS_SQL = "SELECT DISTINCT * FROM sky_objects ORDER BY objid LIMIT 5"


def measurement_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Compute cut points for 32 equal-frequency bins per measurement, as tree split candidates."""
    return profiling.compute_quantile_cuts(
        cleaning.filter_valid_rows(_read_catalog(spark, tables)), SKY.measurements
    )


def clean_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Write the catalog with a numeric label, dropping rows with a missing motion value."""
    return features.clean(_read_catalog(spark, tables), output_path(spark, "cleaned"))


CLEANED_CATALOG_SQL = f"""
    SELECT * EXCLUDE (obj_type), {LABEL} AS label
    FROM sky_objects WHERE rowv <> -9999 AND colv <> -9999"""


def drop_incomplete_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Apply strict cleaning: keep only rows with all measurements and an exact known class name."""
    labelled = cleaning.with_label(
        cleaning.filter_valid_rows(_read_catalog(spark, tables)), strict=True
    )
    return labelled.dropna(subset=["label"])


COMPLETE_OBJECTS_SQL = f"""
    SELECT * EXCLUDE (obj_type), {LABEL} AS label
    FROM ({VALID_ROWS_SQL}) WHERE obj_type IN ('galaxy', 'star')"""


def fill_missing_measurements(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing measurements with the column mean, keeping every row."""
    imputed = cleaning.impute_means(_read_catalog(spark, tables))
    return imputed.select(SKY.key, *SKY.measurements, "n_filled")


FILLED_MEASUREMENTS_SQL = f"""
    SELECT objid, {format_per_measurement("coalesce(v.{x}, avg(v.{x}) OVER (), 0) AS {x}")},
           {format_per_measurement("(v.{x} IS NULL)::INT", " + ")} AS n_filled
    FROM (SELECT objid, {format_per_measurement("if(isfinite({x}), {x}, NULL) AS {x}")}
          FROM (SELECT * REPLACE (nullif(rowv, -9999) AS rowv, nullif(colv, -9999) AS colv)
                FROM sky_objects)) v"""


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """Write the training table with a label and a vector of measurements for each valid row."""
    return features.write_training_table(
        _read_catalog(spark, tables), output_path(spark, "training")
    )


TRAINING_TABLE_SQL = f"""
    SELECT objid, {LABEL} AS label, [{format_per_measurement("{x}")}] AS features FROM ({VALID_ROWS_SQL})"""


def correlation_matrix_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export the feature correlation matrix to one text file and read it back as heatmap cells."""
    path = f"{output_path(spark, 'correlations')}/correlation_matrix.txt"
    return features.export_correlations(_read_catalog(spark, tables), path)


CORRELATION_MATRIX_SQL = f"""
    WITH names AS (
        SELECT unnest(range({len(SKY.numeric)}))::INT AS place,
               unnest({list(SKY.numeric)}) AS name),
    cells AS MATERIALIZED (
        SELECT row_no, unnest(range({len(SKY.numeric)})) AS place,
               unnest([{", ".join(SKY.numeric)}]) AS x
        FROM (SELECT *, row_number() OVER () AS row_no FROM ({VALID_ROWS_SQL}))),
    found AS (
        SELECT a.place AS i, b.place AS j, corr(a.x, b.x) AS r
        FROM cells a JOIN cells b USING (row_no)
        GROUP BY ALL HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x))
    SELECT i, j, a.name AS feature_i, b.name AS feature_j, if(i = j, 1, r) AS corr
    FROM (SELECT place AS i, unnest(range({len(SKY.numeric)}))::INT AS j FROM names)
    JOIN names a ON a.place = i JOIN names b ON b.place = j LEFT JOIN found USING (i, j)"""


def correlated_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the feature pairs so strongly correlated that one feature is redundant."""
    matrix = correlate(
        cleaning.filter_valid_rows(_read_catalog(spark, tables)), SKY.numeric
    )
    return matrix.cells(spark, matrix.strong_pairs())


STRONG_PAIRS_SQL = (
    f"SELECT * FROM ({CORRELATION_MATRIX_SQL}) WHERE i < j AND abs(corr) >= 0.7"
)


def prune_correlated_features(spark: SparkSession, tables: str) -> DataFrame:
    """Report which correlated features to drop under the greedy and conservative strategies."""
    return features.prune_features(
        _read_catalog(spark, tables), output_path(spark, "training")
    )


def standard_scale(spark: SparkSession, tables: str) -> DataFrame:
    """Standardise each measurement in the valid rows to mean 0 and standard deviation 1."""
    df = cleaning.filter_valid_rows(_read_catalog(spark, tables)).select(
        SKY.key, *SKY.measurements
    )
    return Scaler.standard(df, SKY.measurements).apply(df)


def _standardise_sql(fit_predicate: str) -> str:
    value = f"if({fit_predicate}, {{x}}, NULL)"
    return format_per_measurement(
        f"if(min({value}) OVER () < max({value}) OVER (), "
        f"({{x}} - avg({value}) OVER ()) / stddev_samp({value}) OVER (), 0) AS {{x}}"
    )


STANDARD_SCALED_SQL = (
    f"SELECT objid, {_standardise_sql('true')} FROM ({VALID_ROWS_SQL})"
)


def minmax_scale(spark: SparkSession, tables: str) -> DataFrame:
    """Scale each measurement in the valid rows to [0, 1], as needed for naive Bayes."""
    df = cleaning.filter_valid_rows(_read_catalog(spark, tables)).select(
        SKY.key, *SKY.measurements
    )
    return Scaler.min_max(df, SKY.measurements).apply(df)


MIN_MAX_SCALED = format_per_measurement(
    "coalesce(({x} - min({x}) OVER ()) / nullif(max({x}) OVER () - min({x}) OVER (), 0), 0.5) "
    "AS {x}"
)
MIN_MAX_SCALED_SQL = f"SELECT objid, {MIN_MAX_SCALED} FROM ({VALID_ROWS_SQL})"


def scale_fit_on_train(spark: SparkSession, tables: str) -> DataFrame:
    """Standardise with a saved scaler fitted only on the training rows, to avoid data leakage."""
    path = f"{output_path(spark, 'scaler')}/scaler.json"
    scaled = features.scale_without_leakage(_read_catalog(spark, tables), path)
    return scaled.select(SKY.key, "split_name", *SKY.measurements)


TRAIN_SCALED_SQL = f"""
    SELECT objid, if(is_train, 'train', 'test') AS split_name, {_standardise_sql("is_train")}
    FROM (SELECT *, {IS_TRAIN} AS is_train FROM ({VALID_ROWS_SQL}))"""


def random_split(spark: SparkSession, tables: str) -> DataFrame:
    """Randomly split the catalog into 80 percent training and 20 percent test rows."""
    split_df = splitting.random_split(_read_catalog(spark, tables))
    return split_df.select(SKY.key, "camcol", cleaning.label(), "split_name")


def hash_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split 80/20 by object ID hash, so each object is always assigned to the same split."""
    return splitting.hash_split(_read_catalog(spark, tables).select(SKY.key), SKY.key)


HASH_SPLIT_SQL = f"""
    SELECT objid, if({IS_TRAIN}, 'train', 'test') AS split_name,
           if({IS_TRAIN}, ('0x' || {DIGEST}[:8])::BIGINT % 3, NULL)::INT AS fold
    FROM sky_objects"""


def stratified_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Split each class exactly 80/20 and assign its training objects to three equal folds."""
    return splitting.stratified_split(
        cleaning.with_label(_read_catalog(spark, tables)), SKY.key
    )


STRATIFIED_FOLDS_SQL = f"""
    SELECT objid, label, if(p % 5 = 0, 'test', 'train') AS split_name,
           if(p % 5 = 0, NULL, (p - p // 5 - 1) % 3)::INT AS fold
    FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY {DIGEST}, objid) AS p
          FROM (SELECT DISTINCT objid, {LABEL} AS label FROM sky_objects))"""
