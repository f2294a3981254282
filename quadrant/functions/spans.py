"""Run-length encoded masks: arrays of row spans ``(y, x0, x1)``, where ``x1`` is exclusive.

Spans are never expanded to pixels, so the cost is independent of span width.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quadrant.functions.portions import (
    limit_arrow_batch_size,
    slice_by_size,
    release_memory,
)
from quadrant.schemas import SPANS_TYPE

# Resolving overlaps uses about 20 times the memory of the input spans.
SPANS_PER_BATCH = 50_000


def visible_parts(masks: Column) -> Column:
    """Return the unoccluded ``(spans, n_pixels)`` of each mask in an array ordered bottom to top.

    The resulting spans are merged and sorted. Spans that are empty or contain a null are ignored.
    """
    limit_arrow_batch_size(SparkSession.active())
    return_type = f"array<struct<spans: {SPANS_TYPE}, n_pixels: bigint>>"
    return F.arrow_udf(_visible_parts_batched, return_type)(masks)


def shared_pixels(a: Column, b: Column) -> Column:
    """Count the pixels where two masks intersect. Both must be non-empty ``visible_parts`` output."""
    return F.arrow_udf(_count_intersection_pixels, "bigint")(a, b)


def _count_intersection_pixels(a: pa.Array, b: pa.Array) -> pa.Array:
    """Count intersecting pixels by differencing prefix sums of ``b`` at each span's ends in ``a``."""

    def encode_endpoints(masks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Complex numbers sort lexicographically: by mask and row first, then by column.
        y, x0, x1 = (field.to_numpy() for field in masks.flatten().flatten())
        row_key = (pc.list_parent_indices(masks).to_numpy() << 32) + y
        return row_key + 1j * x0, row_key + 1j * x1

    starts, ends = encode_endpoints(b)
    lengths = (ends - starts).imag
    prefix_sum = np.append(0, lengths.cumsum(dtype=np.int64))

    def count_pixels_before(point: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(ends, point, side="right")
        next_start = np.append(starts, np.inf)[idx]
        return prefix_sum[idx] + np.where(
            next_start < point, point - next_start, 0
        ).imag.astype(int)

    before_start, before_end = map(count_pixels_before, encode_endpoints(a))
    n_spans = a.value_lengths().to_numpy()
    return pa.array(
        np.add.reduceat(before_end - before_start, n_spans.cumsum() - n_spans)
    )


def _visible_parts_batched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for stacks in batches:
        n_spans = np.zeros(len(stacks), np.int64)
        spans_per_mask = stacks.flatten().value_lengths().fill_null(0)
        np.add.at(
            n_spans,
            pc.list_parent_indices(stacks).to_numpy(),
            spans_per_mask.to_numpy(),
        )
        for batch_slice in slice_by_size(n_spans, SPANS_PER_BATCH):
            yield _visible_parts(stacks[batch_slice])
    release_memory()


def _visible_parts(stacks: pa.Array) -> pa.Array:
    masks = stacks.flatten()
    y, x0, x1 = masks.flatten().flatten()
    is_valid = pc.and_(y.is_valid(), pc.less(x0, x1))
    mask_idx, y, x0, x1 = (
        values.filter(is_valid).to_numpy().astype(np.int64)
        for values in (pc.list_parent_indices(masks), y, x0, x1)
    )
    # Flatten the rows of all stacks onto one axis, with 2^32 positions per row.
    bias = 1 << 31
    stack_idx = pc.list_parent_indices(stacks).to_numpy()[mask_idx]
    row_keys, row = np.unique((stack_idx << 32) + y + bias, return_inverse=True)
    start, end, mask_idx = _top_layer_runs(
        (row << 32) + x0 + bias, (row << 32) + x1 + bias, mask_idx
    )

    order = np.argsort(mask_idx, kind="stable")
    fields = [
        (value[order] & 0xFFFFFFFF) - bias
        for value in (row_keys[start >> 32], start, end)
    ]
    spans = pa.StructArray.from_arrays(
        [f.astype(np.int32) for f in fields], ["y", "x0", "x1"]
    )
    n_pixels = np.zeros(len(masks), np.int64)
    np.add.at(n_pixels, mask_idx, end - start)
    arrays = [
        _to_list_array(np.bincount(mask_idx, minlength=len(masks)), spans),
        n_pixels,
    ]
    return _to_list_array(
        stacks.value_lengths(),
        pa.StructArray.from_arrays(arrays, ["spans", "n_pixels"]),
    )


def _top_layer_runs(
    start: np.ndarray, end: np.ndarray, layer: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the maximal runs over which the highest covering ``layer`` is constant.

    Uses coordinate compression, as the top layer cannot change between adjacent endpoints. Each
    interval updates two power-of-two blocks of segments, and the block maxima are then propagated
    down to individual segments (a reverse sparse table).
    """
    endpoints, indices = np.unique(np.concatenate([start, end]), return_inverse=True)
    start_idx, end_idx = np.split(indices, 2)
    level = np.frexp(end_idx - start_idx)[1] - 1
    top_layer = np.full(len(endpoints), -1)
    for power in range(level.max(initial=-1), -1, -1):
        block_size, at_level = 1 << power, level == power
        top_layer[block_size:] = np.maximum(
            top_layer[block_size:], top_layer[:-block_size]
        )
        np.maximum.at(top_layer, start_idx[at_level], layer[at_level])
        np.maximum.at(top_layer, end_idx[at_level] - block_size, layer[at_level])
    boundaries = np.flatnonzero(np.diff(top_layer, prepend=-1))
    is_covered = top_layer[boundaries[:-1]] >= 0
    run_starts = boundaries[:-1][is_covered]
    run_ends = boundaries[1:][is_covered]
    return endpoints[run_starts], endpoints[run_ends], top_layer[run_starts]


def _to_list_array(lengths: np.ndarray | pa.Array, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
