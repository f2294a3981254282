"""Load trained image models from an ONNX file or a table of model versions.

The loader factories return the ``load`` callable expected by ``operators.inference``. Weights are
broadcast once per executor. A model missing from its table raises only when an image needs it.
"""

from collections.abc import Callable
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.functions.stumps import DecisionStump, scan_with_stumps
from quadrant.operators.inference import Cascade, Network, Segmenter

MAX_MODEL_BYTES = 1 << 30
MAX_STUMPS = 100_000


def read_model_file(spark: SparkSession, path: str) -> DataFrame:
    """Read an ONNX file into a DataFrame with a binary ``content`` column."""
    return spark.read.load(path, "binaryFile")


def get_latest_model(versions_df: DataFrame, model: str) -> DataFrame:
    """Return the ``(model_id, model, content)`` row with the highest ID for ``model``."""
    return _filter_latest_version(
        versions_df.where(F.col("model") == model), "model_id"
    )


def onnx_network(model: DataFrame) -> Callable[[], Network]:
    """Return a loader for an ONNX detector.

    The model's first output must have seven values per box: 0, class, confidence and four
    bounding box coordinates.
    """
    load_predictor = _make_onnx_loader(model)

    def load() -> Network:
        predict = load_predictor()
        return lambda blob: predict(blob).reshape(-1, 7)[:, 1:]

    return load


def onnx_segmenter(model: DataFrame) -> Callable[[], Segmenter]:
    """Return a loader for a model that maps a 1 x 3 x H x W RGB float tensor to boolean masks."""
    load_predictor = _make_onnx_loader(model)

    def load() -> Segmenter:
        predict = load_predictor()
        return lambda image: predict(
            image.transpose(2, 0, 1)[None].astype(np.float32, order="C")
        )

    return load


def get_latest_cascade(versions_df: DataFrame) -> Callable[[], Cascade]:
    """Return a loader for the cascade with the highest ``cascade_id``, given one row per stump."""
    rows = (
        _filter_latest_version(versions_df, "cascade_id")
        .distinct()
        .take(MAX_STUMPS + 1)
    )
    if len(rows) > MAX_STUMPS:
        raise ValueError(f"a cascade may have at most {MAX_STUMPS} stumps")
    rows.sort(key=lambda row: (row.stage, row.stump_no))
    stages = [
        [
            DecisionStump(
                list(map(tuple, s.rects)), s.threshold, s.vote_below, s.vote_above
            )
            for s in stage
        ]
        for _, stage in groupby(rows, key=lambda row: row.stage)
    ]

    def load() -> Cascade:
        if not stages:
            raise LookupError("no cascade has been saved")
        return partial(scan_with_stumps, stages=stages)

    return load


def _filter_latest_version(versions_df: DataFrame, id_column: str) -> DataFrame:
    return versions_df.where(
        F.col(id_column) == versions_df.agg(F.max(id_column)).first()[0]
    )


def _make_onnx_loader(
    model: DataFrame,
) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """Broadcast the weights and return a task-side loader. Executors need ``onnxruntime``."""
    within_limit = F.length("content") <= MAX_MODEL_BYTES
    size_error = F.raise_error(f"a model may have at most {MAX_MODEL_BYTES} bytes")
    row = model.select(
        F.when(within_limit, F.col("content")).otherwise(size_error)
    ).first()
    weights = model.sparkSession.sparkContext.broadcast(row and bytes(row[0]))

    def load_predictor() -> Callable[[np.ndarray], np.ndarray]:
        import onnxruntime

        if weights.value is None:
            raise LookupError("no version of the model has been saved")
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        # Prevent ONNX Runtime from retaining buffers for every image size it has seen.
        options.enable_mem_pattern = options.enable_cpu_mem_arena = False
        session = onnxruntime.InferenceSession(weights.value, options)
        input_name = session.get_inputs()[0].name
        return lambda tensor: session.run(None, {input_name: tensor})[0]

    return load_predictor
