"""Helpers for passing texts and sorted groups to Python in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadrant.functions.portions import (
    limit_arrow_batch_size,
    slice_by_size,
    release_memory,
)

TEXT_BATCH_BYTES = 1 << 20

TextKernel = Callable[[list[bytes]], pa.Array]
BatchKernel = Callable[[pa.RecordBatch], pa.RecordBatch]
RowKernel = Callable[[dict], Iterable[dict]]


def to_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8, treating null as empty and replacing invalid sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).cast("binary")


def map_texts(
    text: Column | str,
    kernel_factory: Callable[[], TextKernel],
    return_type: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> Column:
    """Map each full text to one value with an Arrow UDF. ``kernel_factory`` runs once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for batch_slice in slice_texts(texts, batch_bytes):
                yield kernel(texts[batch_slice].to_pylist())
        del kernel
        release_memory()

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)(to_utf8(text))


def map_text_batches(
    df: DataFrame,
    kernel_factory: Callable[[], BatchKernel],
    schema: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Apply a kernel to batches sized by ``text`` bytes. ``kernel_factory`` runs once per task."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = kernel_factory()
        for batch in batches:
            for batch_slice in slice_texts(batch["text"], batch_bytes):
                yield kernel(batch[batch_slice])
        del kernel
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_documents(
    df: DataFrame, kernel_factory: Callable[[], RowKernel], schema: str
) -> DataFrame:
    """Like ``map_text_batches``, but the kernel maps each input row to zero or more rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def make_batch_kernel() -> BatchKernel:
        kernel = kernel_factory()
        return lambda batch: pa.RecordBatch.from_pylist(
            [output_row for row in batch.to_pylist() for output_row in kernel(row)],
            arrow_schema,
        )

    return map_text_batches(df, make_batch_kernel, schema)


def slice_texts(texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES) -> list[slice]:
    """Return contiguous slices of about ``batch_bytes`` bytes. Oversized texts are not split."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), batch_bytes)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch into about ``batch_size`` rows without splitting a key across batches.

    The input must be sorted by the integer column ``key``.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            combined = pa.concat_batches([*pending, batch.slice(start, batch_size)])
            keys = combined[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending = [combined.slice(last_group_start)]
    yield from pending


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
