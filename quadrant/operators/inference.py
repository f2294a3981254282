"""Batch inference with detection and segmentation models on decoded images.

Each function takes ``load``, which runs once per task to load the model, and returns the model's
raw output as rows. Scaling, grouping and rendering then run on those rows as Spark jobs.
"""

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.functions.pixels import mask_to_spans, to_network_input, to_grey
from quadrant.operators.pictures import ImageFunction, apply_image_udf
from quadrant.operators.skew import spread
from quadrant.schemas import SPANS_TYPE

# Maps the output of ``to_network_input`` to rows of class, confidence and normalised coordinates.
Network = Callable[[np.ndarray], np.ndarray]
# Maps a greyscale image to rows of ``x, y, w, h`` for the windows that contain a face.
Cascade = Callable[[np.ndarray], np.ndarray]
# Maps an RGB image to one boolean mask of the same size per object.
Segmenter = Callable[[np.ndarray], Iterable[np.ndarray]]


def run_network(
    images: DataFrame, load: Callable[[], Network], min_confidence: float = 0.0
) -> DataFrame:
    """Return ``(image_id, width, height, det_id, class_id, confidence, x0, y0, x1, y1)`` per box.

    A network outputs thousands of boxes per image, so low-confidence ones are dropped in the task.
    """

    def predict_boxes(network: Network, image: np.ndarray) -> list[tuple]:
        detections = network(to_network_input(image))
        det_ids = np.flatnonzero(detections[:, 1].astype(float) >= min_confidence)
        selected = zip(det_ids.tolist(), detections[det_ids].tolist())
        return [(det_id, int(class_id), *box) for det_id, (class_id, *box) in selected]

    schema = "det_id bigint, class_id int, confidence float, x0 float, y0 float, x1 float, y1 float"
    return _run_inference(images, load, predict_boxes, schema, "width", "height")


def run_cascade(images: DataFrame, load: Callable[[], Cascade]) -> DataFrame:
    """Return ``(image_id, x, y, w, h)`` for each window that the cascade accepts, at any scale."""

    def predict_windows(cascade: Cascade, image: np.ndarray) -> list[tuple]:
        return list(map(tuple, cascade(to_grey(image)).tolist()))

    return _run_inference(images, load, predict_windows, "x int, y int, w int, h int")


def run_segmenter(
    images: DataFrame, load: Callable[[], Segmenter], model_name: str
) -> DataFrame:
    """Return ``(image_id, mask_id, area, spans, model)`` for each predicted mask."""

    def predict_masks(segmenter: Segmenter, image: np.ndarray) -> list[tuple]:
        masks = enumerate(segmenter(image))
        return [
            (mask_id, np.count_nonzero(mask), mask_to_spans(mask))
            for mask_id, mask in masks
        ]

    df = _run_inference(
        images, load, predict_masks, f"mask_id bigint, area int, spans {SPANS_TYPE}"
    )
    return df.withColumn("model", F.lit(model_name))


def _run_inference(
    images: DataFrame,
    load: Callable,
    predict: Callable,
    schema: str,
    *passthrough_cols: str,
) -> DataFrame:
    def load_predict_fn() -> ImageFunction:
        model = load()
        return lambda image: {"found": predict(model, image)}

    images = images.select("image_id", "width", "height", "pixels")
    if len(images.inputFiles()) < images.sparkSession.sparkContext.defaultParallelism:
        images = spread(images, "image_id")
    results = apply_image_udf(
        load_predict_fn, f"found array<struct<{schema}>>", F.col("pixels")
    )
    return images.select("image_id", *passthrough_cols, F.inline(results["found"]))
