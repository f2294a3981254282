"""Post-processing of detections: ``(image_id, det_id, class_id, confidence, x0, y0, x1, y1)``.

Coordinates are normalised to the image size. They are stored as floats and compared as doubles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrant.functions.boxes import EDGES, corner_columns, scaled_box
from quadrant.functions.numbers import is_finite
from quadrant.operators.skew import lookup_join

BACKGROUND_CLASS = 0
FACE_CLASS = 1
FACE_CONFIDENCE = 0.85
COORDINATE_LIMIT = 10


@dataclass(frozen=True)
class NmsConfig:
    """Non-maximum suppression (NMS) settings for a single-shot detector."""

    min_confidence: float = 0.01
    candidates_per_class: int = 400
    max_overlap: float = 0.45
    boxes_per_image: int = 200


def is_confident_face(min_confidence: float = FACE_CONFIDENCE) -> Column:
    is_confident = is_finite("confidence") & (
        F.col("confidence").cast("double") >= min_confidence
    )
    return (F.col("class_id") == FACE_CLASS) & is_confident


def has_valid_coordinates() -> Column:
    return F.expr(
        " AND ".join(f"abs({coord}) <= {COORDINATE_LIMIT}" for coord in EDGES)
    )


def filter_confident_faces(
    candidates: DataFrame, min_confidence: float = FACE_CONFIDENCE
) -> DataFrame:
    return candidates.where(is_confident_face(min_confidence) & has_valid_coordinates())


def non_max_suppression(
    candidates: DataFrame, config: NmsConfig = NmsConfig()
) -> DataFrame:
    """Apply greedy NMS per image and class, adding each box's rank in its image as ``place``.

    Spark applies the candidate limit in every task before the shuffle, so a dense image's boxes are
    never all collected in one task, and the sequential step runs on bounded lists.
    """
    eligible = candidates.where(
        (F.col("class_id") != BACKGROUND_CLASS)
        & is_finite("confidence")
        & (F.col("confidence").cast("double") > config.min_confidence)
        & has_valid_coordinates()
    )
    group_cols = ["image_id", "class_id"]
    top_k = _top_k_by_confidence(
        eligible.distinct(), group_cols, config.candidates_per_class
    )
    box = F.struct("place", "det_id", "confidence", *EDGES)
    grouped = top_k.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(box)).alias("boxes")
    )

    @F.arrow_udf(grouped.schema["boxes"].dataType)
    def nms_udf(boxes: pa.Array) -> pa.Array:
        return _nms_kernel(boxes, config.max_overlap)

    selected = grouped.select(*group_cols, F.inline(nms_udf("boxes")))
    return _top_k_by_confidence(selected, ["image_id"], config.boxes_per_image).select(
        "image_id", "det_id", "place", "class_id", "confidence", *EDGES
    )


def detect_faces(
    candidates: DataFrame, sizes: DataFrame, min_confidence: float = FACE_CONFIDENCE
) -> DataFrame:
    """Return the confident faces after NMS, in pixel coordinates, for images of known size.

    A box can only be suppressed by a more confident one, so the threshold is applied first.
    """
    confident_faces = filter_confident_faces(candidates, min_confidence)
    faces = non_max_suppression(confident_faces).join(
        get_image_sizes(sizes), "image_id"
    )
    return faces.select(
        "image_id",
        "det_id",
        F.col("place").alias("face_no"),
        "confidence",
        *corner_columns(scaled_box()),
    )


def to_pixels(detections: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return ``image_id, det_id, confidence`` and pixel corners (null if the size is unknown)."""
    with_sizes = lookup_join(
        detections, get_image_sizes(sizes), "image_id", ["det_id"], how="left"
    )
    return with_sizes.select(
        "image_id", "det_id", "confidence", *corner_columns(scaled_box())
    )


def get_image_sizes(files: DataFrame) -> DataFrame:
    with_sizes = files.where("width IS NOT NULL AND height IS NOT NULL")
    return with_sizes.select("image_id", "width", "height")


def _top_k_by_confidence(boxes: DataFrame, by: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc("confidence"), "det_id")
    )
    return boxes.withColumn("place", rank).where(F.col("place") <= k)


def _nms_kernel(box_lists: pa.Array, iou_threshold: float) -> pa.Array:
    """Run vectorised NMS on all lists; each iteration keeps every list's first remaining box."""
    boxes = box_lists.flatten()
    list_ids = pc.list_parent_indices(box_lists).to_numpy()
    x0, y0, x1, y1 = (
        boxes.field(coord).to_numpy().astype(np.float64) for coord in EDGES
    )
    area = (x1 - x0) * (y1 - y0)
    keep_mask = np.zeros(len(boxes), bool)
    remaining = np.arange(len(boxes))
    while len(remaining):
        is_first = np.diff(list_ids[remaining], prepend=-1) != 0
        keep_mask[remaining[is_first]] = True
        a = remaining[is_first][is_first.cumsum() - 1][~is_first]
        b = remaining[~is_first]
        inter_width = np.minimum(x1[a], x1[b]) - np.maximum(x0[a], x0[b])
        inter_height = np.minimum(y1[a], y1[b]) - np.maximum(y0[a], y0[b])
        inter = inter_width.clip(0) * inter_height.clip(0)
        iou = np.divide(inter, area[a] + area[b] - inter, out=inter, where=inter > 0)
        remaining = b[iou <= iou_threshold]
    offsets = np.searchsorted(list_ids[keep_mask], np.arange(len(box_lists) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), boxes.filter(keep_mask))
