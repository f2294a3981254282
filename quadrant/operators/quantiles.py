"""Approximate quantiles from mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.functions.sql import double
from quadrant.operators.skew import merger

# Keeps the rank error of a quantile below 0.04 percent, with 99 percent confidence.
SKETCH_SIZE = 8192


def compute_bin_edges(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n_bins: int
) -> DataFrame:
    """Compute approximate equal-frequency bin edges (``cuts``) and ``n_rows`` for each group.

    Each task builds one KLL sketch per group, and the sketches are merged in two stages.
    """
    sketch = F.kll_sketch_agg_double(value_col, SKETCH_SIZE).alias("sketch")
    merged_df = (
        df.groupBy(*group_cols, merger())
        .agg(sketch)
        .groupBy(*group_cols)
        .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    )
    probabilities = ", ".join(double(k / n_bins) for k in range(1, n_bins))
    return merged_df.select(
        *group_cols,
        F.expr(f"kll_sketch_get_quantile_double(sketch, array({probabilities}))").alias(
            "cuts"
        ),
        F.kll_sketch_get_n_double("sketch").alias("n_rows"),
    )
