"""Catalog profiling: column statistics, class balance, quantiles and row previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType

from quadrant.functions.sql import double, double_array, finite, quoted
from quadrant.operators.cleaning import has_no_sentinel, label
from quadrant.operators.quantiles import compute_bin_edges
from quadrant.schemas import SKY, CatalogLayout

_KEYS_PER_LOOKUP = 32


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into one ``(*keep, column_no, value)`` row per cell.

    Aggregating the result by ``column_no`` takes one scan and compiles to one small loop regardless
    of the column count. Hundreds of separate aggregates would disable whole-stage codegen.
    """
    return df.selectExpr(
        *keep, f"posexplode({double_array(columns)}) AS (column_no, value)"
    )


def column_name(columns: Sequence[str]) -> Column:
    return F.get(F.lit(list(columns)), "column_no")


def profile_columns(df: DataFrame, sentinel: float = SKY.sentinel) -> DataFrame:
    """Return one row per column with its type and its null, NaN, infinite and sentinel counts.

    Fractional columns also get the min, max, mean and sample standard deviation of valid values.
    """
    cell_exprs = []
    for field in df.schema:
        name = quoted(field.name)
        numeric_expr = name if isinstance(field.dataType, NumericType) else "NULL"
        is_fractional = isinstance(field.dataType, FractionalType)
        struct_fields = f"isnull({name}) AS absent, double({numeric_expr}) AS x, {is_fractional} AS measured"
        cell_exprs.append(f"struct({struct_fields})")
    valid_expr = f"if(measured AND {finite('x')} AND x != {double(sentinel)}, x, NULL)"
    count_exprs = {
        "n_rows": "count(*)",
        "n_null": "count_if(absent)",
        "n_nan": "count_if(isnan(x))",
        "n_infinite": "count_if(abs(x) = double('inf'))",
        "n_sentinel": f"count_if(x = {double(sentinel)})",
    }
    stat_exprs = {
        "min_value": "min(valid)",
        "max_value": "max(valid)",
        "mean_value": "avg(valid)",
        "sd": "stddev_samp(valid) * int(min(valid) < max(valid))",
    }
    summary_df = (
        df.selectExpr(
            f"posexplode(array({', '.join(cell_exprs)})) AS (column_no, cell)"
        )
        .select("column_no", "cell.*")
        .withColumn("valid", F.expr(valid_expr))
        .groupBy("column_no")
        .agg(
            *(
                F.expr(f"{expr} AS {name}")
                for name, expr in (count_exprs | stat_exprs).items()
            )
        )
    )
    names, types = zip(*df.dtypes)
    columns_df = df.sparkSession.tvf.posexplode(F.lit(list(types))).toDF(
        "column_no", "data_type"
    )
    columns_df = columns_df.withColumn("column_name", column_name(names))
    return (
        columns_df.join(summary_df, "column_no", "left")
        .select("column_name", "column_no", "data_type", *count_exprs, *stat_exprs)
        .fillna(0, subset=list(count_exprs))
    )


def class_balance(catalog_df: DataFrame, layout: CatalogLayout = SKY) -> DataFrame:
    """Return each raw class value's label, row count, share and count after sentinel filtering."""
    class_col = quoted(layout.class_column)
    class_counts_df = catalog_df.groupBy(class_col).agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_no_sentinel(layout)).alias("n_kept"),
    )
    total_rows = catalog_df.select(F.count("*")).scalar()
    share = (F.col("n_rows") / total_rows).alias("share")
    return class_counts_df.select(class_col, label(layout), "n_rows", share, "n_kept")


def preview(df: DataFrame, key_col: str, limit: int = 5) -> DataFrame:
    """Return one row for each of the ``limit`` lowest keys, treating equal keys as duplicates.

    The keys are first read from the key column alone, without a shuffle, and then pushed down to
    the scan as a filter. Multiple lookups are only needed when keys are heavily duplicated.
    """
    lowest_keys = []
    keys_df = df.select(key_col).orderBy(key_col)
    while len(lowest_keys) < limit and (key_rows := keys_df.take(_KEYS_PER_LOOKUP)):
        lowest_keys += dict.fromkeys(row[0] for row in key_rows)
        keys_df = keys_df.where(F.col(key_col) > lowest_keys[-1])
    return df.where(F.col(key_col).isin(lowest_keys[:limit])).dropDuplicates([key_col])


def compute_quantile_cuts(
    df: DataFrame, columns: Sequence[str], n_bins: int = 32
) -> DataFrame:
    """Return each column's equal-frequency bin edges as ``(feature, k, cut, n_rows)`` rows."""
    edges_df = compute_bin_edges(
        unpivot_columns(df, columns), ["column_no"], "value", n_bins
    )
    cuts_df = edges_df.select(
        column_name(columns).alias("feature"), F.posexplode("cuts"), "n_rows"
    )
    return cuts_df.selectExpr("feature", "pos + 1 AS k", "col AS cut", "n_rows")
