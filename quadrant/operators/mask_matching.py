"""Matching of segmentation masks between two models by intersection over union (IoU)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrant.concurrency import map_concurrently
from quadrant.functions.boxes import make_box, intersection_area
from quadrant.functions.spans import shared_pixels, visible_parts
from quadrant.operators.skew import (
    lookup_join,
    many_to_many_join,
    split_oversized_groups,
    spread,
)
from quadrant.sources.workspace import checkpointed, stored

MAX_MASKS_PER_IMAGE = 500
PROBES_PER_TILE = 500

# IoU thresholds tried in order when searching an image with many masks.
_IOU_THRESHOLDS = (0.9, 0.75, 0.5, 0.2, 0.0)
_SIZE_BUCKET_RATIO = 1.2


def find_best_matches(
    masks: DataFrame, model: str, other_model: str, max_masks: int = MAX_MASKS_PER_IMAGE
) -> DataFrame:
    """Return ``(image_id, mask_id, match_id, shared_pixels, iou)`` for each mask of ``model``.

    The match has the highest IoU, with ties broken by lowest id; it is null if no mask overlaps.
    In images with up to ``max_masks`` masks, those whose bounding boxes intersect are compared.
    Images with more masks are searched through an index. Both strategies are exact.
    """
    masks = masks.where(F.col("model").isin(model, other_model))
    regular, oversized = split_oversized_groups(masks, ["image_id"], max_masks)
    pairs = _build_shapes(regular, model, "a").join(
        _build_shapes(regular, other_model, "b"), "image_id"
    )
    overlaps = _compute_overlaps(
        pairs.where(intersection_area(F.col("a.box"), F.col("b.box")) > 0)
    )
    if oversized is not None:
        shapes = _build_shapes(oversized, model, "a")
        candidates = _build_shapes(oversized, other_model, "b")
        overlaps = overlaps.union(_search_best_overlaps(shapes, candidates))
    return _select_best_match(
        overlaps.union(_as_unmatched(masks.where(F.col("model") == model)))
    )


def _as_unmatched(masks: DataFrame) -> DataFrame:
    return masks.selectExpr(
        "image_id",
        "mask_id",
        "bigint(NULL) AS match_id",
        "0L AS shared_pixels",
        "0D AS iou",
    )


def _select_best_match(overlaps: DataFrame) -> DataFrame:
    best = F.expr("max(struct(iou, ~match_id, match_id, shared_pixels)) AS best")
    matches = overlaps.groupBy("image_id", "mask_id").agg(best)
    return matches.select(
        "image_id", "mask_id", "best.match_id", "best.shared_pixels", "best.iou"
    )


def _build_shapes(masks: DataFrame, model: str, alias: str) -> DataFrame:
    """Return a model's non-empty masks as ``(id, spans, n_pixels, box)``, with disjoint spans."""
    merged = masks.where(F.col("model") == model).select(
        "image_id",
        F.col("mask_id").alias("id"),
        F.inline(visible_parts(F.array("spans"))),
    )
    box = make_box(
        "array_min(spans.x0)",
        "array_min(spans.y)",
        "array_max(spans.x1)",
        "array_max(spans.y) + 1L",
    )
    shape = F.struct("id", "spans", "n_pixels", box.alias("box"))
    return merged.where("n_pixels > 0").select("image_id", shape.alias(alias))


def _compute_overlaps(pairs: DataFrame) -> DataFrame:
    """Compute the exact IoU of each pair of shapes; ``match_id`` is null if they are disjoint."""
    overlaps = pairs.withColumn(
        "shared_pixels", shared_pixels(F.col("a.spans"), F.col("b.spans"))
    )
    return overlaps.selectExpr(
        "image_id",
        "a.id AS mask_id",
        "if(shared_pixels > 0, b.id, NULL) AS match_id",
        "shared_pixels",
        "shared_pixels / (a.n_pixels + b.n_pixels - shared_pixels) AS iou",
    )


def _search_best_overlaps(shapes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find each shape's best match by searching with decreasing IoU thresholds.

    Few masks can reach a high threshold, so that search is cheap and resolves every shape with a
    close match. Only the rest are searched again, with their best IoU so far as a lower bound.
    """
    candidates = (
        candidates.groupBy("image_id", "b.spans")
        .agg(F.min("b").alias("b"))
        .drop("spans")
    )
    shapes, candidates = map_concurrently(
        shapes.sparkSession, checkpointed, [shapes.distinct(), candidates]
    )
    probes, index = map_concurrently(
        shapes.sparkSession,
        stored,
        [_explode_spans(shapes, "a"), _explode_spans(candidates, "b")],
    )
    max_size, index_levels = index.agg(
        F.max("b_size"), F.collect_set(_tile_level("b"))
    ).first()
    levels = sorted(
        {*index_levels, *probes.agg(F.collect_set(_tile_level("a"))).first()[0]}
    )

    best = _as_unmatched(shapes.withColumn("mask_id", F.col("a.id")))
    unresolved = best
    for threshold in _IOU_THRESHOLDS:
        if unresolved.isEmpty():
            break
        thresholds = unresolved.selectExpr(
            "image_id", "mask_id AS a_id", f"greatest(iou, {threshold}D) AS bar"
        )
        active_probes = spread(
            probes.join(thresholds, ["image_id", "a_id"]), "image_id", "a_id"
        )
        prefix_index = index.where(F.expr("b_left / b_size") >= threshold)
        pair_ids = _find_candidate_pairs(
            active_probes, prefix_index, max_size or 1, levels
        )
        best = checkpointed(
            _select_best_match(
                best.union(
                    _compute_overlaps(_join_shape_pairs(pair_ids, shapes, candidates))
                )
            )
        )
        unresolved = best.where(F.col("iou") < threshold)
    return best


def join_nearby_spans(
    probes: DataFrame, index: DataFrame, join_keys: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    """Join spans ``a_x0, a_x1`` to nearby spans ``b_x0, b_x1`` with the same ``join_keys``.

    The result contains every overlapping pair and few false positives. Two spans are joined on
    tiles sized for the longer one, of width ``2 ** level``. So a span covers at most two tiles on
    each of the ``levels`` in use, and two short spans are never joined on a wide tile.
    """

    def explode_tiles(spans: DataFrame, side: str, other_side: str) -> DataFrame:
        coarser_levels = F.filter(
            F.lit(list(levels)), lambda level: level > _tile_level(side)
        )
        level_keys = F.concat(
            F.array(
                *(
                    _level_struct(_tile_level(side), longer_side)
                    for longer_side in (side, "neither")
                )
            ),
            F.transform(coarser_levels, lambda level: _level_struct(level, other_side)),
        )
        bounds = (
            f"shiftright(bigint({end}), level)"
            for end in (f"{side}_x0", f"{side}_x1 - 1")
        )
        tile = F.expr(f"explode(sequence({', '.join(bounds)}))")
        return spans.select("*", F.inline(level_keys)).withColumn("tile", tile)

    probes = explode_tiles(probes, "a", "b")
    index = explode_tiles(index, "b", "a")
    tile_keys = [*join_keys, "level", "longer", "tile"]
    return many_to_many_join(
        probes, index, tile_keys, ["a_id", "a_x0"], PROBES_PER_TILE
    )


def _level_struct(level: Column, longer_side: str) -> Column:
    return F.struct(level.alias("level"), F.lit(longer_side).alias("longer"))


def _tile_level(side: str) -> Column:
    """Return the lowest even level whose tiles are at least as wide as the span."""
    bits = F.length(F.bin(F.expr(f"bigint({side}_x1) - {side}_x0 - 1")))
    return bits + bits % 2


def _find_candidate_pairs(
    probes: DataFrame, index: DataFrame, max_size: int, levels: Sequence[int]
) -> DataFrame:
    """Use prefix filtering to find the pairs that may reach a probe's IoU threshold, ``bar``.

    In row-major order, two masks can share no more pixels than either has remaining from their
    first overlapping spans. To reach a high IoU they must therefore overlap early and be of similar
    size, so only a mask's leading spans probe the index, and only in the size buckets near its own.
    Their centroids must also be close, since only non-shared pixels can move them apart.
    """
    threshold, size = F.col("bar"), F.col("a_size")
    min_match_size = F.greatest(size * threshold - 1, F.lit(1))
    max_match_size = F.least(F.try_divide(size, threshold) + 1, F.lit(max_size))
    buckets = F.sequence(_size_bucket(min_match_size), _size_bucket(max_match_size))
    probes = probes.where(F.col("a_left") / size >= threshold).withColumn(
        "class", F.explode(buckets)
    )
    index = index.withColumn("class", _size_bucket(F.col("b_size")))

    max_shared = F.least(
        "a_left",
        "b_left",
        _intersection_upper_bound("x"),
        _intersection_upper_bound("y"),
    )
    return join_nearby_spans(probes, index, ["image_id", "y", "class"], levels).where(
        F.expr("a_x0 < b_x1 AND b_x0 < a_x1")
        & (max_shared / (size + F.col("b_size") - max_shared) >= threshold)
    )


def _join_shape_pairs(
    pair_ids: DataFrame, shapes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Look up the shapes ``a`` and ``b`` for each distinct ``(image_id, a_id, b_id)``."""
    pairs = checkpointed(pair_ids.select("image_id", "a_id", "b_id").distinct())
    candidates = candidates.withColumn("b_id", F.col("b.id"))
    pairs = lookup_join(pairs, candidates, ["image_id", "b_id"], spread_by=["a_id"])
    return pairs.join(shapes.withColumn("a_id", F.col("a.id")), ["image_id", "a_id"])


def _explode_spans(shapes: DataFrame, side: str) -> DataFrame:
    """Return one row per span with its mask's size, box, centroid and pixels from that span on."""
    spans = shapes.select("image_id", f"{side}.*").selectExpr(
        "image_id", "id", "n_pixels AS size", "box", "inline(spans)"
    )
    mask_window = Window.partitionBy("image_id", "id")
    length = F.expr("bigint(x1) - x0")
    spans = spans.withColumns(
        {
            "left": F.sum(length).over(mask_window.orderBy(F.desc("y"), F.desc("x0"))),
            "centre_x": F.sum(length * F.expr("(double(x0) + x1) / 2 / size")).over(
                mask_window
            ),
            "centre_y": F.sum(length * F.expr("y / size")).over(mask_window),
        }
    )
    non_key_cols = [name for name in spans.columns if name not in ("image_id", "y")]
    return spans.withColumnsRenamed({name: f"{side}_{name}" for name in non_key_cols})


def _intersection_upper_bound(axis: str) -> Column:
    """Bound the intersection size using the centroid distance, with a margin for rounding error."""
    extent = (
        f"greatest(a_box.{axis}1, b_box.{axis}1) - least(a_box.{axis}0, b_box.{axis}0)"
    )
    min_diff_fraction = f"(abs(a_centre_{axis} - b_centre_{axis}) - 0.001) / ({extent})"
    return F.expr(f"greatest(a_size, b_size) * (1 - {min_diff_fraction})")


def _size_bucket(n_pixels: Column) -> Column:
    return F.floor(F.log(_SIZE_BUCKET_RATIO, n_pixels))
