"""Comparison of detection and segmentation results across models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.functions.boxes import area, scaled_box, intersection_area, window_box
from quadrant.operators.box_grid import BoxGrid
from quadrant.operators.detections import (
    filter_confident_faces,
    is_confident_face,
    get_image_sizes,
)
from quadrant.operators.masks import MODELS
from quadrant.operators.skew import lookup_join, split_oversized_groups
from quadrant.sources.workspace import checkpointed

MAX_BOXES_PER_IMAGE = 2000

# Boxes with an IoU of at least 0.5 differ in size by a factor of 2 at most, and each contains the
# centre of the other.
_GRID_INDEX = BoxGrid(levels=2, reach=0.5, fineness=8)


def find_images_without_detections(
    files: DataFrame, candidates: DataFrame, windows: DataFrame, masks: DataFrame
) -> DataFrame:
    """Return ``(image_id, analysis, url)`` for each image and analysis with no detections."""
    detections = (
        masks.where(F.col("model").isin(*MODELS))
        .selectExpr("image_id", "model AS analysis")
        .union(
            candidates.where(is_confident_face()).selectExpr("image_id", "'network'")
        )
        .union(windows.selectExpr("image_id", "'cascade'"))
    )
    analyses = ("network", "cascade", *MODELS)
    detection_flags = detections.groupBy("image_id").agg(
        *(F.bool_or(F.col("analysis") == name).alias(name) for name in analyses)
    )
    empty_analyses = F.array(
        *(F.when(~F.col(name).eqNullSafe(True), name) for name in analyses)
    )
    images = files.select("image_id", "url").join(detection_flags, "image_id", "left")
    return images.select(
        "image_id", F.explode(empty_analyses).alias("analysis"), "url"
    ).where("analysis IS NOT NULL")


def compare_detectors(
    files: DataFrame,
    candidates: DataFrame,
    windows: DataFrame,
    max_boxes: int = MAX_BOXES_PER_IMAGE,
) -> DataFrame:
    """Count confident face boxes and cascade windows, total and matched, per image of known size.

    A box and a window match if their IoU is at least 0.5. Pairs are never materialised: semi-joins
    stop at the first match. For images with more than ``max_boxes`` boxes and windows, only the
    grid cells that can contain a match are searched.
    """
    sizes = get_image_sizes(files)
    faces = filter_confident_faces(candidates)
    faces = lookup_join(
        faces.distinct(), sizes, "image_id", spread_by=["det_id"], like=faces
    )
    face_boxes = faces.select(
        "image_id", F.lit(True).alias("is_face"), scaled_box().alias("box")
    )
    boxes = face_boxes.union(windows.select("image_id", F.lit(False), window_box()))
    boxes = checkpointed(
        boxes.groupBy("image_id", "is_face", "box").agg(
            F.expr("if(is_face, count(*), 1) AS n")
        )
    )

    regular, oversized = split_oversized_groups(
        boxes.where(area(F.col("box")) > 0), ["image_id"], max_boxes
    )
    matched = _match_within_image(regular)
    if oversized is not None:
        matched = matched.unionByName(_match_on_grid(oversized))

    def count_per_image(
        df: DataFrame, face_count_col: str, window_count_col: str
    ) -> DataFrame:
        return df.groupBy("image_id").agg(
            F.expr(f"sum(if(is_face, n, 0)) AS {face_count_col}"),
            F.expr(f"sum(if(is_face, 0, n)) AS {window_count_col}"),
        )

    return (
        sizes.select("image_id")
        .join(count_per_image(boxes, "n_boxes", "n_windows"), "image_id", "left")
        .join(
            count_per_image(matched, "boxes_confirmed", "windows_confirmed"),
            "image_id",
            "left",
        )
        .fillna(0)
    )


def _match_within_image(boxes: DataFrame) -> DataFrame:
    return _filter_by_match(
        boxes, boxes, place=F.col("image_id"), partner_place="image_id"
    )


def _match_on_grid(boxes: DataFrame) -> DataFrame:
    """Match against each neighbouring cell's sample box, then search the cells for the rest."""
    indexed = checkpointed(_GRID_INDEX.with_cell(boxes))
    cells = checkpointed(_GRID_INDEX.cells(indexed, by=["is_face"]))
    a, b = F.col("a"), F.col("b")
    neighbours = _GRID_INDEX.near(
        cells.where("is_face"),
        cells.where("NOT is_face"),
        _may_match(a["inner"], a["outer"], b["inner"], b["outer"]),
    )
    symmetric_pairs = neighbours.selectExpr("stack(2, a, b, b, a) AS (own, other)")
    neighbours = checkpointed(
        symmetric_pairs.select("own.cell", "own.is_face", "other")
    )

    samples = neighbours.selectExpr("cell", "other.is_face", "other.sample AS box")
    sample_matches = _filter_by_match(indexed, samples, F.col("cell"), "cell")
    box, other = F.col("box"), F.col("other")
    probes = (
        _filter_by_match(indexed, samples, F.col("cell"), "cell", how="anti")
        .join(neighbours, ["cell", "is_face"])
        .where(_may_match(box, box, other["inner"], other["outer"]))
    )
    probe_matches = _filter_by_match(probes, indexed, other["cell"], "cell").select(
        *boxes.columns
    )
    return sample_matches.select(*boxes.columns).union(probe_matches.distinct())


def _filter_by_match(
    boxes: DataFrame,
    candidates: DataFrame,
    place: Column,
    partner_place: str,
    how: str = "semi",
) -> DataFrame:
    """Keep the boxes matched by the other detector, or the unmatched ones with ``how="anti"``.

    ``place`` and ``partner_place`` are the join keys of ``boxes`` and ``candidates``.
    """
    candidates = candidates.select(partner_place, ~F.col("is_face"), "box")
    candidates = candidates.toDF("_place", "_for", "_box")
    box, candidate = F.col("box"), F.col("_box")
    keys_match = (place == F.col("_place")) & (F.col("is_face") == F.col("_for"))
    return boxes.join(
        candidates, keys_match & _may_match(box, box, candidate, candidate), how
    )


def _may_match(
    inner_a: Column, outer_a: Column, inner_b: Column, outer_b: Column
) -> Column:
    """Check if boxes within these bounds can reach an IoU of 0.5; exact if inner equals outer."""
    return 3 * intersection_area(outer_a, outer_b) >= area(inner_a) + area(inner_b)
