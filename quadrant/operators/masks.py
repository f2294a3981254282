"""Resolve overlapping segmentation masks, given as ``(image_id, model, mask_id, area, spans)`` rows.

For each image and model, masks are drawn in descending ``area`` order, with ties broken by
``mask_id``. Each pixel is assigned to the last mask drawn over it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrant.functions.spans import visible_parts
from quadrant.operators.ordering import OrderedGroups, running_sum
from quadrant.operators.skew import split_oversized_groups
from quadrant.sources.workspace import checkpointed

MODELS = ("large", "light")
LAYER_KEY = ("image_id", "model")
MASKS_PER_STACK = 1000

_STACKS_PER_MERGE = 16
_Z_ORDER = ("-bigint(area)", "mask_id")


def visible_spans(masks_df: DataFrame, max_stack: int = MASKS_PER_STACK) -> DataFrame:
    """Return each mask's visible ``spans`` and ``n_pixels``, dropping fully occluded masks.

    Images with up to ``max_stack`` masks are resolved in one task after a single shuffle. Images
    with more masks are resolved per pixel row and produce one record per mask and pixel row.
    """
    regular_df, oversized_df = split_oversized_groups(masks_df, LAYER_KEY, max_stack)
    visible_df = _resolve_occlusion(regular_df, LAYER_KEY)
    return (
        visible_df
        if oversized_df is None
        else visible_df.unionByName(_resolve_occlusion_by_row(oversized_df, max_stack))
    )


def build_label_map(masks_df: DataFrame) -> DataFrame:
    """Return ``(image_id, model, y, x0, x1, mask_id)`` for each maximal visible run of a mask."""
    return visible_spans(masks_df).select(*LAYER_KEY, F.inline("spans"), "mask_id")


def build_visibility_report(masks_df: DataFrame, visible_df: DataFrame) -> DataFrame:
    """Compute each mask's ``paint_order`` and ``visible_pixels`` from ``visible_spans`` output."""
    key_cols = (*LAYER_KEY, "mask_id", "area")
    counts_df = visible_df.select(*key_cols, "n_pixels").union(
        masks_df.select(*key_cols, F.lit(0))
    )
    totals_df = counts_df.groupBy(*key_cols).agg(
        F.sum("n_pixels").alias("visible_pixels")
    )
    ordered_groups = OrderedGroups.of(
        totals_df, LAYER_KEY, list(map(F.expr, _Z_ORDER)), like=masks_df
    )
    return (
        ordered_groups.scan(paint_order=running_sum(F.lit(1)))
        .rows()
        .select(
            *LAYER_KEY, "mask_id", F.col("paint_order").cast("int"), "visible_pixels"
        )
    )


def _resolve_occlusion(masks_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    mask_struct = F.expr(f"struct({', '.join(_Z_ORDER)}, area, spans)")
    stacks_df = masks_df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(mask_struct)).alias("stack")
    )
    resolved_df = stacks_df.select(
        *group_cols,
        "stack.mask_id",
        "stack.area",
        visible_parts(F.col("stack.spans")).alias("part"),
    )
    parts_df = resolved_df.select(
        *group_cols, F.inline(F.arrays_zip("mask_id", "area", "part"))
    )
    return parts_df.select(*group_cols, "mask_id", "area", "part.*").where(
        "n_pixels > 0"
    )


def _resolve_occlusion_by_row(masks_df: DataFrame, max_stack: int) -> DataFrame:
    """Resolve occlusion per pixel row with a tree reduction over bounded stacks of spans.

    The visible output of a stack is bounded by the row width, so the size of each merge does not
    grow with the number of masks.
    """
    spans_df = masks_df.select(*LAYER_KEY, "mask_id", "area", F.inline("spans"))
    topmost_window = Window.partitionBy(*LAYER_KEY, "y", "x0", "x1").orderBy(
        "area", F.desc("mask_id")
    )
    parts_df = checkpointed(
        spans_df.withColumn("place", F.row_number().over(topmost_window))
        .where("place = 1")
        .selectExpr(
            *LAYER_KEY, "y", "mask_id", "area", "array(struct(y, x0, x1)) AS spans"
        )
    )
    max_spans_per_row = (
        parts_df.groupBy(*LAYER_KEY, "y").count().agg(F.max("count")).first()[0] or 0
    )
    stacks_per_row = [1]
    while stacks_per_row[0] * max_stack < max_spans_per_row:
        stacks_per_row.insert(0, stacks_per_row[0] * _STACKS_PER_MERGE)

    stack_key = [*LAYER_KEY, "y", "stack_no"]
    parts_df = parts_df.withColumn("stack_no", F.hash("spans"))
    for n_stacks in stacks_per_row:
        stacked_df = parts_df.withColumn(
            "stack_no", F.pmod("stack_no", F.lit(n_stacks))
        ).repartition(*stack_key)
        # Collect each mask into one record per stack so that its adjacent spans are merged.
        by_mask = stacked_df.groupBy(*stack_key, "mask_id", "area")
        parts_df = _resolve_occlusion(
            by_mask.agg(F.flatten(F.collect_list("spans")).alias("spans")), stack_key
        )
    return parts_df.drop("y", "stack_no")
