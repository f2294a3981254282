"""Classifier persistence. ``classifier.json`` is the commit marker for a saved model."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from quadrant.operators.classifiers import Classifier
from quadrant.sources.storage import Location
from quadrant.sources.workspace import unique_name


def has_classifier(spark: SparkSession, folder: str) -> bool:
    return _metadata_location(spark, folder).exists()


def save_classifier(spark: SparkSession, classifier: Classifier, folder: str) -> None:
    """Write the model to a new subfolder, then commit it, so a partial save is never visible."""
    model = classifier.model
    if not isinstance(model, float):
        model = unique_name("model")
        PipelineModel([classifier.model]).save(f"{folder}/{model}")
    _metadata_location(spark, folder).publish_json(
        {"features": classifier.features, "model": model}
    )


def load_classifier(spark: SparkSession, folder: str) -> Classifier:
    metadata = _metadata_location(spark, folder).read_json()
    model = metadata["model"]
    if not isinstance(model, float):
        (model,) = PipelineModel.load(f"{folder}/{model}").stages
    return Classifier(tuple(metadata["features"]), model)


def _metadata_location(spark: SparkSession, folder: str) -> Location:
    return Location(spark, f"{folder}/classifier.json")
