"""Bounding boxes as struct columns of left, top, right and bottom coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EDGES = ("x0", "y0", "x1", "y1")


def make_box(*edges: str) -> Column:
    """Build a box of integer pixel coordinates from four SQL expressions, truncated toward zero."""
    fields = (
        f"bigint({edge}) AS {name}" for edge, name in zip(edges, EDGES, strict=True)
    )
    return F.expr(f"struct({', '.join(fields)})")


def scaled_box() -> Column:
    """Build a box by scaling normalized ``x0, y0, x1, y1`` by image ``width`` and ``height``."""
    sizes = ("width", "height") * 2
    return make_box(*(f"double({edge}) * {size}" for edge, size in zip(EDGES, sizes)))


def window_box() -> Column:
    """Build a box from the position ``x, y`` and the size ``w, h``."""
    return make_box("x", "y", "bigint(x) + w", "bigint(y) + h")


def corner_columns(box: Column) -> list[Column]:
    """Return the box coordinates as integer columns ``px0, py0, px1, py1``."""
    return [box[edge].try_cast("int").alias(f"p{edge}") for edge in EDGES]


def width(box: Column) -> Column:
    return box["x1"] - box["x0"]


def height(box: Column) -> Column:
    return box["y1"] - box["y0"]


def area(box: Column) -> Column:
    """Return the box area, or 0 if its width or height is not positive."""
    return _clamp_non_negative(width(box)) * _clamp_non_negative(height(box))


def intersection_area(a: Column, b: Column) -> Column:
    overlap_width = F.least(a["x1"], b["x1"]) - F.greatest(a["x0"], b["x0"])
    overlap_height = F.least(a["y1"], b["y1"]) - F.greatest(a["y0"], b["y0"])
    return _clamp_non_negative(overlap_width) * _clamp_non_negative(overlap_height)


def _clamp_non_negative(length: Column) -> Column:
    return F.greatest(length, F.lit(0)).cast("double")
