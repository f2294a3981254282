"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in one task. This module splits large groups into chunks by sort
key range, evaluates the window per chunk, and passes cross-chunk state in one carry row per chunk.
Chunk boundaries are fixed up front, so a recomputed task assigns every row to the same chunk.
If there are no large groups, the plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quadrant.operators.skew import broadcast_if_small, sample_keys
from quadrant.sources.workspace import checkpointed

_IS_CUT = "_is_cut"
_CHUNK = "_piece"

_FRAME_THROUGH_CURRENT = (Window.unboundedPreceding, Window.currentRow)
_FRAME_PRECEDING = (Window.unboundedPreceding, -1)
_FRAME_UNBOUNDED = (Window.unboundedPreceding, Window.unboundedFollowing)


class ChunkedWindowFunction(NamedTuple):
    """A window function decomposed into steps so that it can be evaluated per chunk.

    ``inside`` evaluates it within a chunk. ``summary`` aggregates a chunk, given the sort key.
    ``across`` derives each chunk's carry from the summaries, and ``combine`` applies it to a row.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> ChunkedWindowFunction:
    """Sum the non-null values up to and including the current row."""
    return ChunkedWindowFunction(
        inside=lambda window: F.sum(value).over(
            window.rowsBetween(*_FRAME_THROUGH_CURRENT)
        ),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_FRAME_PRECEDING)
        ),
        combine=_add_carry,
    )


def total(value: Column) -> ChunkedWindowFunction:
    """Sum the non-null values over the whole group."""
    return ChunkedWindowFunction(
        inside=lambda window: F.sum(value).over(window.rowsBetween(*_FRAME_UNBOUNDED)),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_FRAME_UNBOUNDED)
        ),
        combine=lambda inside, carry: F.coalesce(carry, inside),
    )


def previous_non_null(value: Column) -> ChunkedWindowFunction:
    """Get the last non-null value before the current row."""
    return _last_non_null_in_frame(value, _FRAME_PRECEDING)


def last_non_null(value: Column) -> ChunkedWindowFunction:
    """Get the last non-null value up to and including the current row (forward fill)."""
    return _last_non_null_in_frame(value, _FRAME_THROUGH_CURRENT)


def next_value(value: Column) -> ChunkedWindowFunction:
    """Get the next row's value, or null on a group's last row. ``value`` must be non-null."""
    return ChunkedWindowFunction(
        inside=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows in ascending order. Methods name new columns after their keyword arguments."""

    _rows: DataFrame
    _by: tuple[str, ...]
    _order: tuple[Column | str, ...]
    _has_cuts: bool
    _has_subgroups: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[Column | str],
        like: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group ``df`` and split large groups into chunks. An empty ``by`` gives a global order.

        If given, ``like`` is sampled for chunk boundaries instead of ``df``. It should be cheaper
        to read and have a similar distribution of ``by`` and ``order``. The unfiltered source table
        of ``df`` works best, because its row count is available from Parquet metadata.
        """
        key_exprs = {"_group": F.xxhash64(F.lit(0), *by), "_key": _order_key(order)}
        keys_df = (
            (df if like is None else like).withColumns(key_exprs).select(*key_exprs)
        )
        boundaries = _compute_chunk_boundaries(keys_df, always_divide=not by)
        if not boundaries:
            return cls(df, tuple(by), tuple(order), _has_cuts=False)

        max_boundaries = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py()
        boundaries = df.sparkSession.createDataFrame(boundaries)
        # Match the types exactly, including nullability, to avoid a cast in every comparison.
        key_exprs["_key"] = key_exprs["_key"].cast(
            boundaries.schema["_cuts"].dataType.elementType
        )
        keyed_df = df.withColumns(key_exprs)
        if by:
            keyed_df = keyed_df.join(F.broadcast(boundaries), "_group", "left")
        else:
            keyed_df = keyed_df.withColumn("_cuts", boundaries.select("_cuts").scalar())
        chunked_df = with_bucket_index(
            keyed_df, _CHUNK, "_key", "_cuts", max_boundaries
        ).select(*df.columns, _CHUNK, F.isnotnull("_cuts").alias(_IS_CUT))
        return cls(chunked_df, tuple(by), tuple(order), _has_cuts=True)

    def rows(self) -> DataFrame:
        return self._rows.drop(_IS_CUT, _CHUNK)

    def assign(self, **columns: Column) -> OrderedGroups:
        return replace(self, _rows=self._rows.withColumns(columns))

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, _rows=self._rows.where(condition))

    def thin(self, predicate: Callable[[WindowSpec], Column]) -> OrderedGroups:
        """Drop redundant rows, keeping those that match a window predicate.

        The window does not cross chunk boundaries.
        """
        return self.keep_few(predicate(self._window))

    def keep_few(self, condition: Column) -> OrderedGroups:
        """Filter like ``where``, optimised for highly selective conditions.

        With large groups, the result is checkpointed and rechunked to avoid recomputing it later.
        """
        filtered_df = self._rows.withColumn("_needed", condition).where("_needed")
        filtered_groups = replace(self, _rows=filtered_df.drop("_needed"))
        if not self._has_cuts:
            return filtered_groups
        return OrderedGroups.of(
            checkpointed(filtered_groups.rows()), self._by, self._order
        )

    def subgroups(
        self, by: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Subdivide the groups without a shuffle. ``order`` may only refine the current order."""
        return replace(
            self, _by=(*self._by, *by), _order=tuple(order), _has_subgroups=True
        )

    def scan(self, **functions: ChunkedWindowFunction) -> OrderedGroups:
        """Apply window functions that do not depend on each other.

        Functions in one call share a carry row per chunk; each extra ``scan`` rereads large groups.
        """
        chunk_cols, window = self._piece, self._window
        df = self._rows.withColumns(
            {name: f.inside(window) for name, f in functions.items()}
        )
        if not self._has_cuts:
            return replace(self, _rows=df)

        sort_key = _order_key(self._order)
        carry_window = Window.partitionBy(*self._by).orderBy(_CHUNK)
        carry_cols = [
            f.across(F.col(name), carry_window).alias(name)
            for name, f in functions.items()
        ]
        carry_df = (
            self._rows.where(_IS_CUT)
            .groupBy(*chunk_cols)
            .agg(*(f.summary(sort_key).alias(name) for name, f in functions.items()))
            .select(
                F.struct(*chunk_cols).alias("_target"),
                F.struct(*carry_cols).alias("_carry"),
            )
        )
        # There are at most two chunks per boundary, so only subgroups can make this table large.
        carry_df = (
            broadcast_if_small(carry_df)
            if self._has_subgroups
            else F.broadcast(carry_df)
        )
        combined_cols = {
            name: f.combine(F.col(name), F.col("_carry")[name])
            for name, f in functions.items()
        }
        df = df.join(carry_df, F.struct(*chunk_cols) == F.col("_target"), "left")
        return replace(
            self, _rows=df.withColumns(combined_cols).drop("_target", "_carry")
        )

    @property
    def _piece(self) -> tuple[str, ...]:
        return (*self._by, _CHUNK, _IS_CUT) if self._has_cuts else self._by

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._piece).orderBy(*self._order)


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    value_col: str,
    boundaries_col: str,
    max_boundaries: int,
) -> DataFrame:
    """Add ``output_col``: the count of elements <= ``value_col`` in sorted array ``boundaries_col``.

    Uses a binary search with one projection per step. Unlike a higher-order function, this stays in
    whole-stage codegen, which reads a joined array in place instead of copying it into every row.
    """
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = f"{output_col} + {1 << bit}"
        next_index = F.expr(
            f"if(get({boundaries_col}, {candidate} - 1) <= {value_col}, {candidate}, {output_col})"
        )
        df = df.withColumn(output_col, next_index)
    return df


def _last_non_null_in_frame(
    value: Column, frame: tuple[int, int]
) -> ChunkedWindowFunction:
    return ChunkedWindowFunction(
        inside=lambda window: F.last(value, True).over(window.rowsBetween(*frame)),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda summary, window: F.last(summary, True).over(
            window.rowsBetween(*_FRAME_PRECEDING)
        ),
        combine=F.coalesce,
    )


def _add_carry(inside: Column, carry: Column) -> Column:
    return F.coalesce(inside + carry, inside, carry)


def _order_key(order: Sequence[Column | str]) -> Column:
    columns = [F.col(column) if isinstance(column, str) else column for column in order]
    if len(columns) == 1:
        return columns[0]
    return F.struct(
        *(column.alias(f"k{index}") for index, column in enumerate(columns))
    )


def _compute_chunk_boundaries(
    keys_df: DataFrame, always_divide: bool
) -> pa.Table | None:
    """Sample the chunk boundaries (``_cuts``) of each large ``_group``.

    Boundaries are spaced one chunk apart, so their count never exceeds the number of chunks.
    """
    sample = sample_keys(keys_df, always_divide)
    if sample is None:
        return None
    groups_df = sample.rows.groupBy("_group").agg(
        F.sort_array(F.collect_list("_key")).alias("keys")
    )
    boundaries_expr = (
        f"filter(keys, (key, n) -> n > 0 AND n % {sample.per_piece} = 0) AS _cuts"
    )
    return (
        groups_df.where(F.size("keys") > sample.hot_above)
        .selectExpr("_group", boundaries_expr)
        .toArrow()
    )
