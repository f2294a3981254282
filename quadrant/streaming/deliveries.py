"""Ingest and classify catalog deliveries as they arrive.

The input is a stream of ``(file_name, line_no, line)``, or raw text files from ``stream_lines``.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.concurrency import run_concurrently
from quadrant.functions.sql import quoted
from quadrant.operators.classifiers import Classifier
from quadrant.operators.cleaning import has_no_sentinel, filter_valid_rows, with_label
from quadrant.operators.deliveries import accepted, parse_lines
from quadrant.operators.training import TrainingSet
from quadrant.schemas import SKY, CatalogLayout
from quadrant.sources.models import has_classifier, load_classifier, save_classifier
from quadrant.sources.text import number_lines
from quadrant.sources.workspace import cached
from quadrant.streaming.job import StreamJob

_LINE_KEY_SCHEMA = "file_name string, line_no bigint"
_RUN_COUNTS = ("n_rows", "n_galaxy", "n_star", "n_unlabelled", "n_sentinel")


class DeliveryIngest(StreamJob):
    """Appends well-formed lines to ``accepted`` and malformed lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.accepted = self.table("accepted", f"{_LINE_KEY_SCHEMA}, {SKY.schema}")
        self.quarantine = self.table(
            "quarantine", f"{_LINE_KEY_SCHEMA}, line string, line_status string"
        )
        counts_schema = ", ".join(f"{name} bigint" for name in ("run", *_RUN_COUNTS))
        self._runs = self.table("runs", counts_schema, keys=["run"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(_ensure_line_numbers(batch_df))) as parsed_df:
            malformed_df = parsed_df.where(
                "line_status IN ('field_count', 'bad_value')"
            )
            run_concurrently(
                self.spark,
                lambda: self.accepted.write(accepted(parsed_df), batch_id),
                lambda: self.quarantine.write(malformed_df, batch_id),
                lambda: self._add_to_counts(accepted(parsed_df), batch_id),
            )

    def _add_to_counts(self, objects_df: DataFrame, batch_id: int) -> None:
        object_class = F.col(SKY.class_column)
        counts_df = objects_df.groupBy("run").agg(
            F.count("*").alias("n_rows"),
            F.count_if(object_class == SKY.negative_class).alias("n_galaxy"),
            F.count_if(object_class == SKY.positive_class).alias("n_star"),
            F.count_if(object_class.isNull()).alias("n_unlabelled"),
            F.count_if(~has_no_sentinel()).alias("n_sentinel"),
        )
        previous_df = self._runs.read(before=batch_id)
        totals_df = (
            previous_df.alias("earlier")
            .join(counts_df.alias("added"), "run", "right")
            .selectExpr(
                "run",
                *(f"coalesce(earlier.{c}, 0) + added.{c} AS {c}" for c in _RUN_COUNTS),
            )
        )
        self._runs.write(totals_df, batch_id)

    def read(self) -> DataFrame:
        """Return class and missing-value counts per run."""
        return self._runs.read()


class DeliveryClassifier(StreamJob):
    """Appends a prediction for each valid line, always using the model saved in the job folder."""

    def __init__(self, spark: SparkSession, folder: str, layout: CatalogLayout = SKY):
        super().__init__(spark, folder)
        self.layout = layout
        self._model_folder = f"{folder}/model"
        key_ddl = f"{quoted(layout.key)} {layout.types[layout.key]}"
        self._predictions = self.table(
            "predictions",
            f"{_LINE_KEY_SCHEMA}, {key_ddl}, probability double, prediction double",
        )

    def train_once(
        self, catalog_df: DataFrame, model_name: str = "random_forest"
    ) -> None:
        """Train on the valid rows of ``catalog_df`` and save the model, unless one exists."""
        if not has_classifier(self.spark, self._model_folder):
            train_df = with_label(
                filter_valid_rows(catalog_df, self.layout), self.layout
            )
            with TrainingSet(train_df, self.layout.measurements) as training_set:
                save_classifier(
                    self.spark, training_set.train(model_name), self._model_folder
                )

    @cached_property
    def _classifier(self) -> Classifier:
        return load_classifier(self.spark, self._model_folder)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_rows(
            accepted(parse_lines(_ensure_line_numbers(batch_df), self.layout)),
            self.layout,
        )
        self._predictions.write(self._classifier.score(valid_df), batch_id)

    def read(self) -> DataFrame:
        return self._predictions.read()


def _ensure_line_numbers(batch_df: DataFrame) -> DataFrame:
    return batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
