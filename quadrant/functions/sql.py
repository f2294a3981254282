"""Spark SQL string helpers. For many columns, one statement builds much faster than Columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return f"double('{float(value)!r}')"


def finite(name: str) -> str:
    return f"abs({quoted(name)}) < double('inf')"


def double_array(names: Iterable[str]) -> str:
    return "array(" + ", ".join(f"double({quoted(name)})" for name in names) + ")"


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like ``withColumns`` for SQL strings: each expression resolves against the input columns."""
    projections = {name: quoted(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in projections.items())
    )


def with_optimizer_barrier(*columns: Column) -> Column:
    """Wrap expensive ``columns`` in a generator to block predicate pushdown.

    Catalyst inlines a regular column's expression into every downstream filter that uses it, but
    does not push a filter below the generator that produces the column.
    """
    return F.inline(F.array(F.struct(*columns)))
