"""Image annotation jobs that use stored model output or run inference directly.

Each job writes a table with one row per decodable image, including images with no detections.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.functions.boxes import corner_columns, scaled_box
from quadrant.functions.payloads import encode_payload
from quadrant.functions.pixels import Colour
from quadrant.operators import inference
from quadrant.operators.cascade import group_windows
from quadrant.operators.detections import (
    FACE_CONFIDENCE,
    filter_confident_faces,
    detect_faces,
)
from quadrant.operators.masks import MODELS, build_visibility_report, visible_spans
from quadrant.operators.painting import GREEN, RED, frame_boxes, tint_masks
from quadrant.operators.pictures import decode_valid_images, encode_ppm
from quadrant.sources.workspace import checkpointed, stored


class Annotation(NamedTuple):
    """A model's detections (one row each) and all images with those detections drawn on them."""

    found: DataFrame
    pictures: DataFrame

    def write(self, output_folder: str) -> DataFrame:
        """Write the images to Parquet in a ``payload`` column and return the detections."""
        keys = [name for name in ("image_id", "model") if name in self.pictures.columns]
        payload = encode_payload(encode_ppm()).alias("payload")
        self.pictures.select(*keys, payload).write.parquet(output_folder)
        return self.found


def annotate_network_faces(
    candidates: DataFrame, files: DataFrame, output_folder: str
) -> DataFrame:
    """Write ``(image_id, payload)`` with red boxes on network-detected faces; return the faces."""
    return _annotate_with_boxes(
        decode_valid_images(files), detect_faces(candidates, files), RED
    ).write(output_folder)


def annotate_cascade_faces(
    windows: DataFrame, files: DataFrame, output_folder: str
) -> DataFrame:
    """Write ``(image_id, payload)`` with green boxes on cascade detections; return the faces."""
    return _annotate_with_boxes(
        decode_valid_images(files), group_windows(windows), GREEN
    ).write(output_folder)


def annotate_segments(
    masks: DataFrame,
    files: DataFrame,
    output_folder: str,
    models: tuple[str, ...] = MODELS,
) -> DataFrame:
    """Write ``(image_id, model, payload)`` with mask overlays; return each mask's visibility."""
    return _annotate_with_masks(decode_valid_images(files), masks, models).write(
        output_folder
    )


def with_network(
    pictures: DataFrame, load: Callable[[], inference.Network]
) -> Annotation:
    """Run a network with built-in non-maximum suppression and draw red boxes on confident faces."""
    boxes = filter_confident_faces(
        inference.run_network(pictures, load, FACE_CONFIDENCE)
    )
    faces = boxes.select(
        "image_id", "det_id", "confidence", *corner_columns(scaled_box())
    )
    return _annotate_with_boxes(pictures, faces, RED)


def with_cascade(
    pictures: DataFrame, load: Callable[[], inference.Cascade]
) -> Annotation:
    """Run a cascade on decoded images, group its windows, and draw green boxes on the faces."""
    windows = checkpointed(inference.run_cascade(pictures, load))
    return _annotate_with_boxes(pictures, group_windows(windows), GREEN)


def with_segmenters(
    pictures: DataFrame, loads: Mapping[str, Callable[[], inference.Segmenter]]
) -> Annotation:
    """Segment decoded images with each named model and overlay the masks on one copy per model."""
    masks = [
        inference.run_segmenter(pictures, loader, model)
        for model, loader in loads.items()
    ]
    return _annotate_with_masks(
        pictures, stored(reduce(DataFrame.union, masks)), tuple(loads)
    )


def draw_confident_boxes(
    candidates: DataFrame, files: DataFrame, output_folder: str
) -> DataFrame:
    """Draw all confident face boxes without non-maximum suppression; write them as PPM ``content``.

    Returns ``n_boxes``, ``n_painted`` and the pixel ``checksum`` for each image.
    """
    boxes = filter_confident_faces(candidates)
    images = frame_boxes(decode_valid_images(files), boxes, RED, relative=True).select(
        "image_id",
        "n_painted",
        F.md5("pixels").alias("checksum"),
        encode_ppm().alias("content"),
    )
    counts = boxes.groupBy("image_id").agg(F.count_distinct("det_id").alias("n_boxes"))
    report = (
        stored(images, output_folder)
        .join(counts, "image_id", "left")
        .fillna({"n_boxes": 0})
    )
    return report.select("image_id", "n_boxes", "n_painted", "checksum")


def _annotate_with_boxes(
    pictures: DataFrame, faces: DataFrame, colour: Colour
) -> Annotation:
    faces = checkpointed(faces)
    return Annotation(faces, frame_boxes(pictures, faces.dropna(), colour))


def _annotate_with_masks(
    pictures: DataFrame, masks: DataFrame, models: tuple[str, ...]
) -> Annotation:
    visible = stored(visible_spans(masks))
    return Annotation(
        build_visibility_report(masks, visible), tint_masks(pictures, visible, models)
    )
