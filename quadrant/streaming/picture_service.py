"""Streaming image inference: look up each requested image, run the model and store the result."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.concurrency import map_concurrently, run_concurrently
from quadrant.functions.portions import limit_arrow_batch_size
from quadrant.operators.masks import MODELS
from quadrant.operators.pictures import decode_valid_images, encode_ppm
from quadrant.operators.requests import HANDLERS, validate_requests
from quadrant.operators.skew import broadcast_if_small, many_to_many_join
from quadrant.plans.annotation import (
    Annotation,
    with_cascade,
    with_network,
    with_segmenters,
)
from quadrant.sources import picture_models
from quadrant.sources.workspace import checkpointed, stored, temporary_path
from quadrant.streaming.job import StreamJob

Annotator = Callable[[DataFrame], Annotation]

# The join copies the image for every request, so split hot keys across tasks at a low threshold.
COPIES_PER_TASK = 1000

_REQUEST_SCHEMA = "request_id bigint, image_id bigint, outcome string"


def load_latest_annotators(
    models_df: DataFrame, stumps_df: DataFrame
) -> dict[str, Annotator]:
    """Return the four supported annotators, keyed by handler name, using the latest models."""

    def onnx_task(loader_factory: Callable, model: str) -> Callable:
        return lambda: loader_factory(picture_models.get_latest_model(models_df, model))

    cascade, network, *segmenters = run_concurrently(
        models_df.sparkSession,
        lambda: picture_models.get_latest_cascade(stumps_df),
        onnx_task(picture_models.onnx_network, "network"),
        *(onnx_task(picture_models.onnx_segmenter, model) for model in MODELS),
    )
    annotators = {
        f"segment_{model}": partial(with_segmenters, loads={model: loader})
        for model, loader in zip(MODELS, segmenters)
    }
    return annotators | {
        "cascade": partial(with_cascade, load=cascade),
        "network": partial(with_network, load=network),
    }


class ImageService(StreamJob):
    """Appends each request once: to ``saved`` with its annotated PPM image, or to ``set_aside``.

    ``files`` is the table of fetched images. Within a batch, each model runs once per distinct
    image. Duplicate requests can arrive at any time, so the deduplication state never expires.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        files: DataFrame,
        annotators: Mapping[str, Annotator],
    ):
        super().__init__(spark, folder)
        self.files = files
        self.annotators = annotators
        result_schema = "file_name string, n_found bigint, picture binary"
        self.saved = self.table("saved", f"{_REQUEST_SCHEMA}, {result_schema}")
        self.set_aside = self.table("set_aside", _REQUEST_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Micro-batches run in a cloned session, which ignores config set after the query starts.
        limit_arrow_batch_size(stream_df.sparkSession)
        requests_df = stream_df.select(
            "request_id", "menu_option", "image_url", "output_name"
        )
        return requests_df.dropDuplicates(["request_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Checkpointing evaluates the stateful plan exactly once, even for a replayed batch.
        batch_df = checkpointed(batch_df)
        if self.saved.has_version(batch_id):
            return
        urls_df = broadcast_if_small(
            batch_df.select(F.xxhash64("image_url").alias("asked")).distinct()
        )
        requested_files_df = self.files.join(
            urls_df, F.xxhash64("url") == F.col("asked"), "semi"
        )
        with temporary_path(self.spark, "pictures") as path:
            files = stored(requested_files_df, path)
            requests_df = checkpointed(validate_requests(batch_df, files))
            self.set_aside.write(requests_df.where("outcome != 'saved'"), batch_id)
            self._serve(requests_df.where("outcome = 'saved'"), files, batch_id)

    def read(self) -> DataFrame:
        """Return ``(request_id, image_id, outcome, file_name, n_found)`` for every request."""
        saved_df = self.saved.read().drop("picture")
        return saved_df.unionByName(self.set_aside.read(), allowMissingColumns=True)

    def _serve(self, requests_df: DataFrame, files: DataFrame, batch_id: int) -> None:
        def annotate(option: int) -> DataFrame:
            ids_df = (
                requests_df.where(F.col("menu_option") == option)
                .select("image_id")
                .distinct()
            )
            images_df = decode_valid_images(
                files.join(broadcast_if_small(ids_df), "image_id", "semi")
            )
            detections_df, annotated_df = self.annotators[HANDLERS[option]](images_df)
            counts_df = detections_df.groupBy("image_id").count()
            return annotated_df.join(
                broadcast_if_small(counts_df), "image_id", "left"
            ).select(
                "image_id",
                F.lit(option).alias("menu_option"),
                F.coalesce("count", F.lit(0)).alias("n_found"),
                encode_ppm().alias("picture"),
            )

        options = [
            row.menu_option
            for row in requests_df.select("menu_option").distinct().collect()
        ]
        if options:
            results_df = reduce(
                DataFrame.union, map_concurrently(self.spark, annotate, options)
            )
            join_keys = ["image_id", "menu_option"]
            responses_df = many_to_many_join(
                requests_df, results_df, join_keys, ["request_id"], COPIES_PER_TASK
            )
            self.saved.write(responses_df, batch_id)
