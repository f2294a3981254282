"""Feature scaling using native column expressions, fitted in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quadrant.functions.sql import double, quoted, with_expressions
from quadrant.operators.profiling import unpivot_columns
from quadrant.sources.storage import Location


@dataclass(frozen=True)
class Scaler:
    """Maps each column to ``(x - offset) / spread``, or to ``constant`` if its spread is 0."""

    offsets: Mapping[str, float]
    spreads: Mapping[str, float]
    constant: float

    @classmethod
    def standard(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a scaler to mean 0 and sample standard deviation 1. Constant columns map to 0."""
        return cls._fit(df, columns, "avg(value)", "stddev_samp(value)", constant=0.0)

    @classmethod
    def min_max(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a scaler to the range [0, 1]. Constant columns map to 0.5."""
        return cls._fit(
            df, columns, "min(value)", "max(value) - min(value)", constant=0.5
        )

    @classmethod
    def _fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        offset_expr: str,
        spread_expr: str,
        constant: float,
    ) -> Scaler:
        # Detect constant columns by min and max, since rounding error can make stddev non-zero.
        summary_df = (
            unpivot_columns(df, columns)
            .groupBy("column_no")
            .agg(
                F.expr(offset_expr).alias("offset"),
                F.expr(f"if(min(value) < max(value), {spread_expr}, 0)").alias(
                    "spread"
                ),
            )
        )
        column_stats = {name: Row(offset=0.0, spread=0.0) for name in columns}
        column_stats |= {columns[row.column_no]: row for row in summary_df.collect()}
        return cls(
            offsets={name: row.offset for name, row in column_stats.items()},
            spreads={name: row.spread for name, row in column_stats.items()},
            constant=constant,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        return cls(**Location(spark, path).read_json())

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).publish_json(vars(self))

    @property
    def varying(self) -> list[str]:
        """The names of the non-constant columns."""
        return [name for name, spread in self.spreads.items() if spread]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values; other columns pass through."""
        scaled_exprs = dict.fromkeys(self.spreads, double(self.constant))
        for name in self.varying:
            offset = double(self.offsets[name])
            spread = double(self.spreads[name])
            scaled_exprs[name] = f"({quoted(name)} - {offset}) / {spread}"
        return with_expressions(df, scaled_exprs)
