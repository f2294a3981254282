"""Tests for memory usage during image scoring, using synthetic images and a synthetic network."""

import weakref

import numpy as np
import onnxruntime
from pyspark.sql import functions as F

from quadrant.operators.pictures import Scorer, score_images
from quadrant.sources.picture_models import onnx_segmenter
from quadrant.sources.tables import create_local_dataframe
from tests.odd_rows import ppm
from tests.test_inference import build_onnx_model


def test_task_retains_bounded_number_of_scoring_results(spark):
    def load_scorer():
        live_results = weakref.WeakValueDictionary()

        class ScoreResult(dict):
            pass

        def score(_):
            result = ScoreResult(n_held=len(live_results))
            live_results[id(result)] = result
            return result

        return score

    content = F.lit(ppm(64, 48, bytes(64 * 48 * 3))).alias("content")
    files_df = spark.range(0, 2000, 1, 1).select(F.col("id").alias("image_id"), content)
    scored_df = score_images(
        files_df, "held", {"held": Scorer("n_held int", load_scorer)}
    )
    n_scored, max_retained = scored_df.agg(F.count("n_held"), F.max("n_held")).first()
    assert n_scored == 2000 and max_retained < 50


def test_onnx_session_disables_memory_arena_and_memory_pattern(spark, monkeypatch):
    sessions = []

    class RecordingSession(onnxruntime.InferenceSession):
        def __init__(self, *args):
            super().__init__(*args)
            sessions.append(self)

    monkeypatch.setattr(onnxruntime, "InferenceSession", RecordingSession)
    onnx_segmenter(
        create_local_dataframe(
            spark, [[build_onnx_model(np.float32([[1]]))]], "content binary"
        )
    )()
    options = sessions[0].get_session_options()
    assert not options.enable_cpu_mem_arena and not options.enable_mem_pattern
