"""Decode stored images and apply per-image UDFs."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quadrant.functions.pixels import measure
from quadrant.functions.portions import (
    limit_arrow_batch_size,
    slice_by_size,
    release_memory,
)
from quadrant.functions.sql import with_optimizer_barrier

# A binary PPM header: the magic number, a positive width and height, and the maximum colour value.
_PPM_HEADER_PATTERN = r"\AP6\n0*([1-9][0-9]{0,8}) 0*([1-9][0-9]{0,8})\n255\n"
_IS_COMPLETE = "length(content) - length(header) >= 3L * width * height"

# Per-image results are held as Python objects, which can use far more memory than the pixels.
PIXEL_BYTES_PER_BATCH = 256 << 10

ImageFunction = Callable[..., Mapping]


def decode(files_df: DataFrame) -> DataFrame:
    """Split PPM ``content`` into ``width, height, header, pixels, trailer``, keeping ``image_id``.

    ``pixels`` is null if the content is not a PPM image or is truncated.
    """
    return _split_content(_with_header(files_df))


def decode_valid_images(files_df: DataFrame) -> DataFrame:
    """Decode images like ``decode``, dropping those that are invalid or truncated."""
    return _split_content(_with_header(files_df).where(_IS_COMPLETE))


def with_decodable_flag(files_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``image_id``, the ``keep_cols`` columns and an ``is_decodable`` flag."""
    is_decodable = F.expr(f"({_IS_COMPLETE}) IS TRUE AS is_decodable")
    return _with_header(files_df, *keep_cols).select(
        "image_id", *keep_cols, is_decodable
    )


def _with_header(files_df: DataFrame, *keep_cols: str) -> DataFrame:
    header_length = (
        F.octet_length(F.substring_index(F.col("content").cast("string"), "\n", 3)) + 1
    )
    header_text = F.decode(F.substring("content", 1, header_length), "ISO-8859-1")
    header_fields = with_optimizer_barrier(
        F.regexp_extract(header_text, _PPM_HEADER_PATTERN, 1)
        .try_cast("int")
        .alias("width"),
        F.regexp_extract(header_text, _PPM_HEADER_PATTERN, 2)
        .try_cast("int")
        .alias("height"),
        F.regexp_extract(header_text, _PPM_HEADER_PATTERN, 0)
        .cast("binary")
        .alias("header"),
    )
    return files_df.select("image_id", *keep_cols, "content", header_fields)


def _split_content(files_df: DataFrame) -> DataFrame:
    n_bytes = f"if({_IS_COMPLETE}, try_cast(3L * width * height AS INT), NULL)"
    return files_df.withColumn("n_bytes", F.expr(n_bytes)).selectExpr(
        "image_id",
        "width",
        "height",
        "header",
        "substring(content, length(header) + 1, n_bytes) AS pixels",
        "substring(content, length(header) + 1 + n_bytes) AS trailer",
    )


def encode_ppm() -> Column:
    """Encode a decoded image back into PPM bytes."""
    return F.concat("header", "pixels", "trailer")


def apply_image_udf(
    load: Callable[[], ImageFunction], schema: str, pixels: Column, *array_cols: Column
) -> Column:
    """Apply a function to each decoded image, returning a struct, or null if ``pixels`` is null.

    ``load`` runs once per task and returns the function, which avoids loading a model per image.
    The function receives the RGB array followed by the Arrow values of ``array_cols``.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        cached_load = cache(load)

        def process_image(
            height: int, width: int, data: pa.Scalar, *arrays: pa.Scalar
        ) -> Mapping | None:
            if not data.is_valid:
                return None
            image = np.frombuffer(data.as_buffer(), np.uint8).reshape(height, width, 3)
            return cached_load()(image, *(array.values for array in arrays))

        for batch in batches:
            n_bytes = pc.binary_length(batch[2]).fill_null(0).to_numpy()
            for batch_slice in slice_by_size(n_bytes, PIXEL_BYTES_PER_BATCH):
                heights, widths, *other_cols = (column[batch_slice] for column in batch)
                results = map(
                    process_image, heights.to_pylist(), widths.to_pylist(), *other_cols
                )
                yield pa.array(list(results), arrow_type)
        cached_load.cache_clear()
        release_memory()

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, result_schema)(
        "height", "width", pixels, *array_cols
    )


@dataclass(frozen=True)
class Scorer:
    """An image scoring model: its output schema and a function that loads it on an executor."""

    schema: str
    load: Callable[[], ImageFunction]


SCORERS = {
    "pixel_statistics": Scorer(
        "mean_grey double, edge_sum bigint, blue double, green double, red double",
        lambda: measure,
    ),
}


def score_images(
    files_df: DataFrame, name: str, scorers: Mapping[str, Scorer] = SCORERS
) -> DataFrame:
    """Run the named scorer and return ``image_id``, a ``decoded`` flag and the scorer's fields."""
    if name not in scorers:
        raise ValueError(f"unknown scorer {name!r}; choose from {', '.join(scorers)}")
    scores = apply_image_udf(
        scorers[name].load, scorers[name].schema, F.col("pixels")
    ).alias("scores")
    scored_df = decode(files_df).select(
        "image_id", F.isnotnull("pixels").alias("decoded"), scores
    )
    return scored_df.select("image_id", "decoded", "scores.*")
