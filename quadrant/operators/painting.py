"""Draw bounding boxes and mask overlays on decoded images.

Each image is rendered in one task from a list of its shapes. Oversized lists are first clipped and
merged in Spark, which bounds their length by the image size regardless of the number of input
shapes. The pixels of images without shapes never leave the JVM.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.functions.boxes import EDGES, make_box
from quadrant.functions.pixels import FRAME_WIDTH, Colour, draw_frames, tint_spans
from quadrant.operators.pictures import ImageFunction, apply_image_udf
from quadrant.operators.skew import lookup_join, split_oversized_groups, spread

RED = (255, 0, 0)
GREEN = (0, 255, 0)
OVERLAY_OPACITY = 0.35
SHAPES_PER_LIST = 2000


def frame_boxes(
    pictures: DataFrame,
    boxes: DataFrame,
    colour: Colour,
    relative: bool = False,
    max_list: int = SHAPES_PER_LIST,
) -> DataFrame:
    """Draw a border just inside each bounding box (edges inclusive) and add ``n_painted``.

    Boxes use the pixel coordinates ``px0, py0, px1, py1`` or, if ``relative``, ``x0, y0, x1, y1``
    as fractions of the decoded image size.
    """
    edge_cols = (
        F.col(edge if relative else f"p{edge}").cast("double").alias(edge)
        for edge in EDGES
    )
    boxes = boxes.select(
        "image_id", F.struct(*edge_cols, F.lit(relative).alias("relative")).alias("b")
    )
    shapes_df, oversized_df = split_oversized_groups(boxes, ["image_id"], max_list)
    if oversized_df is not None:
        shapes_df = shapes_df.union(
            _merge_border_segments(
                _join_image_size(oversized_df, pictures, spread_by="b")
            )
        )

    shape_lists_df = shapes_df.groupBy("image_id").agg(
        F.collect_list("b").alias("boxes")
    )
    pixel_coords = F.expr(
        f"flatten(transform(boxes, b -> array({', '.join(_pixel_edge_exprs())})))"
    )
    draw_fn = partial(draw_frames, colour=colour)
    rendered = _draw_shapes(
        draw_fn, "pixels binary, n_painted bigint", pixel_coords, F.isnotnull("boxes")
    )
    return _join_shape_lists(pictures, shape_lists_df).select(
        *pictures.drop("pixels").columns,
        F.coalesce(rendered["pixels"], "pixels").alias("pixels"),
        F.coalesce(rendered["n_painted"], F.lit(0)).alias("n_painted"),
    )


def _draw_shapes(
    draw_fn: ImageFunction, schema: str, shapes: Column, has_shapes: Column
) -> Column:
    return apply_image_udf(
        lambda: draw_fn, schema, F.when(has_shapes, F.col("pixels")), shapes
    )


def _pixel_edge_exprs() -> list[str]:
    size_cols = ("width", "height") * 2
    return [
        f"bigint(b.{edge} * if(b.relative, {size}, 1))"
        for edge, size in zip(EDGES, size_cols)
    ]


def _merge_border_segments(boxes: DataFrame) -> DataFrame:
    """Split box borders into segments, clip them to the image and merge redundant ones.

    Each segment is returned as a box thin enough to be completely filled by its own border.
    """
    inset = FRAME_WIDTH - 1
    segments_expr = f"""stack(4,
        true, x0, y0, x1, least(y0 + {inset}, y1),   true, x0, greatest(y1 - {inset}, y0), x1, y1,
        false, x0, y0, least(x0 + {inset}, x1), y1,  false, greatest(x1 - {inset}, x0), y0, x1, y1
    ) AS (is_level, x0, y0, x1, y1)"""
    clipped_df = (
        boxes.withColumn("box", make_box(*_pixel_edge_exprs()))
        .select("image_id", "width", "height", "box.*")
        .selectExpr("image_id", "width", "height", segments_expr)
        .selectExpr(
            "image_id",
            "is_level",
            "greatest(x0, 0) AS x0",
            "greatest(y0, 0) AS y0",
            "if(x1 >= width, width - 1, x1) AS x1",
            "if(y1 >= height, height - 1, y1) AS y1",
        )
        .where("x0 <= x1 AND y0 <= y1")
    )
    # Among segments with the same start, orientation and thickness, the longest covers the rest.
    longest_segment = F.expr(
        "struct(x0, y0, max(x1) AS x1, max(y1) AS y1, false AS relative)"
    )
    by_start = clipped_df.groupBy(
        "image_id", "is_level", "x0", "y0", F.expr("if(is_level, y1, x1)")
    )
    return by_start.agg(longest_segment.alias("b")).select("image_id", "b")


def tint_masks(
    pictures: DataFrame,
    visible: DataFrame,
    models: Sequence[str],
    max_list: int = SHAPES_PER_LIST,
) -> DataFrame:
    """Render one overlay per image and ``model``, with a colour for each mask's visible ``spans``.

    Every image is returned for each of ``models``, unchanged if it has no masks. Colours are hashed
    from the mask key, so they look random but are deterministic across task retries.
    """
    colour = F.hash("image_id", "model", "mask_id").bitwiseAND(0xFFFFFF).alias("colour")
    tints_df = visible.select("image_id", "model", colour, "spans")
    shapes_df, oversized_df = split_oversized_groups(tints_df, ["image_id"], max_list)
    if oversized_df is not None:
        spans_in_bounds = "filter(spans, s -> s.y >= 0 AND s.y < height AND s.x1 > 0 AND s.x0 < width)"
        clipped_df = _join_image_size(oversized_df, pictures, "spans").withColumn(
            "spans", F.expr(spans_in_bounds)
        )
        shapes_df = shapes_df.union(
            clipped_df.where("size(spans) > 0").select(*tints_df.columns)
        )

    shape_lists_df = shapes_df.groupBy("image_id").agg(
        F.collect_list(F.struct("model", "colour", "spans")).alias("tints")
    )
    expected_models = F.lit(list(models))
    all_models = F.array_union(
        expected_models, F.coalesce("tints.model", expected_models)
    )
    layers_df = (
        _join_shape_lists(pictures, shape_lists_df)
        .withColumn("model", F.explode(all_models))
        .withColumn("tints", F.expr("filter(tints, tint -> tint.model = model)"))
    )
    tint_fn = partial(tint_spans, opacity=OVERLAY_OPACITY)
    rendered = _draw_shapes(
        tint_fn, "pixels binary", F.col("tints"), F.size("tints") > 0
    )
    return layers_df.withColumn(
        "pixels", F.coalesce(rendered["pixels"], "pixels")
    ).drop("tints")


def _join_shape_lists(pictures: DataFrame, shape_lists_df: DataFrame) -> DataFrame:
    return spread(pictures, "image_id").join(shape_lists_df, "image_id", "left")


def _join_image_size(df: DataFrame, pictures: DataFrame, spread_by: str) -> DataFrame:
    sizes_df = pictures.select("image_id", "width", "height")
    return lookup_join(df, sizes_df, "image_id", [spread_by])
