"""Label encoding and missing-value handling for catalogs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.functions.sql import (
    double,
    double_array,
    finite,
    quoted,
    with_expressions,
)
from quadrant.schemas import SKY, CatalogLayout


def label(layout: CatalogLayout = SKY, strict: bool = False) -> Column:
    """Encode an exact match of the negative class as 0 and anything else, including null, as 1.

    With ``strict``, only an exact match of the positive class is 1, and unknown values are null.
    """
    class_col = F.col(quoted(layout.class_column))
    fallback = F.when(class_col == layout.positive_class, 1.0) if strict else F.lit(1.0)
    return (
        F.when(class_col == layout.negative_class, 0.0)
        .otherwise(fallback)
        .alias("label")
    )


def with_label(
    catalog: DataFrame, layout: CatalogLayout = SKY, strict: bool = False
) -> DataFrame:
    """Replace the class column with a numeric ``label``."""
    return catalog.withColumn("label", label(layout, strict)).drop(layout.class_column)


def has_no_sentinel(layout: CatalogLayout = SKY) -> Column:
    """Check that no sentinel column contains the sentinel value, using SQL null semantics."""
    conditions = [
        f"{quoted(name)} != {layout.sentinel}" for name in layout.sentinel_columns
    ]
    return F.expr(" AND ".join(["true", *conditions]))


def drop_sentinels(
    catalog: DataFrame, layout: CatalogLayout = SKY, keep_nulls: bool = False
) -> DataFrame:
    """Drop rows where a sentinel column contains the sentinel or, unless ``keep_nulls``, null."""
    is_valid = has_no_sentinel(layout)
    return catalog.where(F.coalesce(is_valid, F.lit(True)) if keep_nulls else is_valid)


def filter_valid_rows(catalog: DataFrame, layout: CatalogLayout = SKY) -> DataFrame:
    """Return rows usable as model input: no sentinel values and only finite measurements."""
    return drop_sentinels(catalog, layout).where(
        " AND ".join(map(finite, layout.measurements))
    )


def impute_means(catalog: DataFrame, layout: CatalogLayout = SKY) -> DataFrame:
    """Impute missing measurements with the column mean, or 0 if the column has no valid values.

    Adds ``n_filled``, the number of imputed values in each row.
    """
    validity_checks = {name: finite(name) for name in layout.measurements}
    for name in layout.sentinel_columns:
        validity_checks[name] += f" AND {quoted(name)} != {layout.sentinel}"
    means = catalog.selectExpr(
        *(
            f"avg(if({check}, {quoted(name)}, NULL))"
            for name, check in validity_checks.items()
        )
    ).first()
    imputed_exprs = {
        name: f"if({check}, {quoted(name)}, {double(mean or 0)})"
        for (name, check), mean in zip(validity_checks.items(), means)
    }
    n_filled = " + ".join(f"if({check}, 0, 1)" for check in validity_checks.values())
    return with_expressions(catalog, {**imputed_exprs, "n_filled": n_filled})


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the given columns into a ``features`` array.

    Their names are stored in the column metadata, which is preserved in Parquet files.
    """
    return F.expr(double_array(features)).alias(
        "features", metadata={"names": list(features)}
    )
