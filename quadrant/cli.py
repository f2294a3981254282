"""Command-line interface: ``python -m quadrant <command> ...``. Each command runs one job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quadrant.operators.alerts import AlertRule
from quadrant.operators.classifiers import FAMILIES
from quadrant.operators.health import HealthRule
from quadrant.operators.masks import MODELS
from quadrant.operators.pictures import decode_valid_images
from quadrant.plans import annotation, monitoring, word_counts
from quadrant.plans.classification import SCENARIOS, TUNED_MODELS, classify_catalog
from quadrant.plans.deliveries import CatalogTable, ingest
from quadrant.plans.evaluation import evaluate_models, leaderboard
from quadrant.plans.requests import dispatch_requests, save_responses
from quadrant.plans.scenarios import run_scenarios
from quadrant.plans.study import study_catalog
from quadrant.queries import discover_queries
from quadrant.schemas import SKY, TABLE_SCHEMAS
from quadrant.session import build_session
from quadrant.sources import picture_models
from quadrant.sources.catalog import catalog_layout, read_catalog
from quadrant.sources.pictures import scan_images
from quadrant.sources.tables import stream_files
from quadrant.sources.text import merge_folder, read_numbered_lines, stream_lines
from quadrant.sources.versioned import find_unused_folders
from quadrant.sources.workspace import stored
from quadrant.streaming.alerts import AlertStream
from quadrant.streaming.counters import ConfusionCounter, HitCounter, WordCounter
from quadrant.streaming.deliveries import DeliveryClassifier, DeliveryIngest
from quadrant.streaming.grid import GridStream
from quadrant.streaming.health import HealthStream
from quadrant.streaming.picture_service import ImageService, load_latest_annotators

MAX_DISPLAY_ROWS = 20

WORD_COUNT_METHODS = {
    "tokenized": word_counts.count_tokenized,
    "single-space": word_counts.count_single_space,
    "two-stage": word_counts.count_in_two_stages,
}
ANNOTATORS_BY_INPUT = {
    "candidates": annotation.annotate_network_faces,
    "windows": annotation.annotate_cascade_faces,
    "masks": annotation.annotate_segments,
}
# Streaming job class and the table that defines its Parquet input schema; None means text input.
STREAMS = {
    "words": (WordCounter, None),
    "deliveries": (DeliveryIngest, None),
    "hits": (HitCounter, "events"),
    "predictions": (ConfusionCounter, "scored_objects"),
    "grid": (GridStream, "up_samples"),
    "alerts": (AlertStream, "up_samples"),
    "health": (HealthStream, "health_checks"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quadrant").setLevel(logging.INFO)
    job = options.pop("run")
    spark = build_session(master=options.pop("master"))
    result = job(spark, **options)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def compare_scenarios(
    spark: SparkSession,
    catalog: str,
    results: str,
    scenarios: list,
    models: list,
    **columns,
) -> DataFrame:
    """Train each model and scaler pair with default hyperparameters, skipping completed runs."""
    layout = catalog_layout(spark, catalog, **columns)
    catalog_df = stored(read_catalog(spark, catalog, layout))
    return run_scenarios(catalog_df, results, scenarios, models, layout)


def evaluate(spark: SparkSession, predictions: str, results: str) -> DataFrame:
    """Write a metrics file for every model in a Parquet table of predictions."""
    return evaluate_models(spark.read.parquet(predictions), results)


def ingest_deliveries(
    spark: SparkSession, deliveries: str, output: str, **columns
) -> DataFrame:
    """Load CSV deliveries into a typed table and quarantine invalid lines."""
    layout = catalog_layout(spark, deliveries, infer_types=False, **columns)
    lines_df = ingest(read_numbered_lines(spark, deliveries), output, layout)
    return lines_df.groupBy("line_status").count()


def merge_deliveries(
    spark: SparkSession, catalog: str, deliveries: str, table: str, **columns
) -> DataFrame:
    """Merge CSV deliveries into a table initialized from the CSV catalog."""
    layout = catalog_layout(spark, catalog, **columns)
    catalog_table = CatalogTable(spark, table, layout)
    catalog_table.create(read_catalog(spark, catalog, layout))
    catalog_table.merge(read_numbered_lines(spark, deliveries))
    return catalog_table.read().groupBy("origin").count()


def annotate(
    spark: SparkSession, pictures: str, output: str, model: str, weights: str
) -> DataFrame:
    """Draw face bounding boxes or segmentation masks on the PPM images in a directory."""
    images_df = decode_valid_images(scan_images(spark, pictures))
    if model == "cascade":
        cascade = picture_models.get_latest_cascade(spark.read.parquet(weights))
        return annotation.with_cascade(images_df, cascade).write(output)
    if weights.endswith(".onnx"):
        saved_model = picture_models.read_model_file(spark, weights)
    else:
        saved_model = picture_models.get_latest_model(
            spark.read.parquet(weights), model
        )
    if model == "network":
        return annotation.with_network(
            images_df, picture_models.onnx_network(saved_model)
        ).write(output)
    segmenters = {model: picture_models.onnx_segmenter(saved_model)}
    return annotation.with_segmenters(images_df, segmenters).write(output)


def serve(
    spark: SparkSession, inbox: str, folder: str, every: str | None, **tables: str
) -> DataFrame:
    """Serve image requests from an input directory using the latest saved models."""
    input_dfs = {name: spark.read.parquet(path) for name, path in tables.items()}
    annotators = load_latest_annotators(input_dfs["models"], input_dfs["stumps"])
    service = ImageService(spark, folder, input_dfs["pictures"], annotators)
    requests = stream_files(spark, inbox, TABLE_SCHEMAS["image_requests"])
    service.start(requests, every).awaitTermination()
    return service.read().groupBy("outcome").count()


def paint(
    spark: SparkSession, found: str, pictures: str, output: str, kind: str
) -> DataFrame:
    """Annotate a Parquet table of images using saved raw model output."""
    return ANNOTATORS_BY_INPUT[kind](
        spark.read.parquet(found), spark.read.parquet(pictures), output
    )


def route_requests(
    spark: SparkSession, requests: str, pictures: str, output: str
) -> DataFrame:
    """Queue a Parquet table of image requests by function and quarantine unroutable ones."""
    routed_df = dispatch_requests(
        spark.read.parquet(requests), spark.read.parquet(pictures), output
    )
    return routed_df.groupBy("outcome").count()


def store_answers(spark: SparkSession, requests: str, output: str) -> DataFrame:
    """Decode and save the images and error messages from function responses."""
    return (
        save_responses(spark.read.parquet(requests), output).groupBy("outcome").count()
    )


def alerts(
    spark: SparkSession, samples: str, output: str, minutes: float, **rule
) -> DataFrame:
    """Apply an alert rule to a Parquet table of scrape samples."""
    alert_rule = AlertRule(duration=timedelta(minutes=minutes), **rule)
    return monitoring.record_alerts(spark.read.parquet(samples), output, alert_rule)


def health(
    spark: SparkSession, checks: str, output: str, fall: int, rise: int
) -> DataFrame:
    """Find when servers left and rejoined their pool, from a Parquet table of health checks."""
    return monitoring.record_transitions(
        spark.read.parquet(checks), output, HealthRule(fall, rise)
    )


def watch(
    spark: SparkSession,
    inbox: str,
    folder: str,
    kind: str,
    every: str | None,
    files: int | None,
    close: bool,
) -> DataFrame:
    """Incrementally update a job's tables from an input directory; resumes on restart."""
    job_class, table = STREAMS[kind]
    if table:
        stream = stream_files(spark, inbox, TABLE_SCHEMAS[table], files_per_batch=files)
    else:
        stream = stream_lines(spark, inbox, files_per_batch=files)
    job = job_class(spark, folder)
    job.start(stream, every).awaitTermination()
    if close:
        job.close()
    return job.read()


def replay(spark: SparkSession, table: str, folder: str, kind: str) -> DataFrame:
    """Replay a table of any layout through a streaming job in arrival order; resumes on restart."""
    job = STREAMS[kind][0](spark, folder)
    job.replay(table)
    return job.read()


def list_unused(spark: SparkSession, table: str) -> None:
    """Print a table's unused directories from earlier runs, which are safe to delete."""
    for folder in find_unused_folders(spark, table):
        print(folder)


def classify_deliveries(
    spark: SparkSession,
    catalog: str,
    inbox: str,
    folder: str,
    every: str | None,
    **columns,
) -> DataFrame:
    """Train a random forest once on a CSV catalog, then classify deliveries as they arrive."""
    layout = catalog_layout(spark, catalog, **columns)
    job = DeliveryClassifier(spark, folder, layout)
    job.train_once(read_catalog(spark, catalog, layout))
    job.start(stream_lines(spark, inbox), every).awaitTermination()
    return job.read()


def query(spark: SparkSession, tables: str, name: str, output: str | None) -> DataFrame:
    """Run a named query over a directory of Parquet tables."""
    result = discover_queries()[name](spark, tables)
    return stored(result, output) if output else result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quadrant")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, *paths: str) -> Callable:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=job)
        for path in paths:
            subparser.add_argument(path)
        return subparser.add_argument

    def add_catalog_command(name: str, job: Callable, *paths: str) -> Callable:
        add_arg = add_command(name, job, *paths)
        add_arg(
            "--class-column",
            help="the class column of a catalog with its own column names",
        )
        add_arg(
            "--negative-class",
            default=SKY.negative_class,
            help="the class with label 0",
        )
        add_arg(
            "--ids",
            nargs="+",
            default=(),
            help="columns that are no features, the key first",
        )
        return add_arg

    add_arg = add_catalog_command(
        "classify", classify_catalog, "catalog_path", "output_folder"
    )
    add_arg("--models", nargs="+", choices=FAMILIES)
    add_arg("--scenario", choices=SCENARIOS, default="standard")

    add_arg = add_catalog_command("compare", compare_scenarios, "catalog", "results")
    add_arg("--scenarios", nargs="+", choices=SCENARIOS, default=list(SCENARIOS))
    add_arg("--models", nargs="+", choices=FAMILIES, default=TUNED_MODELS)

    add_arg = add_catalog_command(
        "study", study_catalog, "catalog_path", "results_folder"
    )
    add_arg("--models", nargs="+", choices=FAMILIES, default=TUNED_MODELS)

    add_command("evaluate", evaluate, "predictions", "results")
    add_command("leaderboard", leaderboard, "results_folder")
    add_catalog_command("ingest", ingest_deliveries, "deliveries", "output")
    add_catalog_command(
        "merge-deliveries", merge_deliveries, "catalog", "deliveries", "table"
    )

    for method, job in WORD_COUNT_METHODS.items():
        add_command(f"count-{method}", job, "input_path", "output_folder")
    add_command("map-words", word_counts.map_words, "input_path", "output_folder")
    add_command("reduce-pairs", word_counts.reduce_pairs, "input_path", "output_folder")
    add_command("merge-parts", merge_folder, "folder", "target")

    add_arg = add_command("annotate", annotate, "pictures", "output")
    add_arg("--model", choices=["network", "cascade", *MODELS], required=True)
    add_arg(
        "--weights",
        required=True,
        help="an .onnx file, or a Parquet table of saved versions",
    )

    add_arg = add_command(
        "serve", serve, "inbox", "pictures", "models", "stumps", "folder"
    )
    add_arg("--every", help='keep running at this interval, such as "1 minute"')

    add_arg = add_command("paint", paint, "found", "pictures", "output")
    add_arg("--kind", choices=ANNOTATORS_BY_INPUT, required=True)

    add_command("route-requests", route_requests, "requests", "pictures", "output")
    add_command("store-answers", store_answers, "requests", "output")

    add_arg = add_command("alerts", alerts, "samples", "output")
    add_arg("--name", default=AlertRule.name)
    add_arg("--job", default=AlertRule.job)
    add_arg("--threshold", type=float, default=AlertRule.threshold)
    add_arg("--minutes", type=float, default=AlertRule.duration / timedelta(minutes=1))

    add_arg = add_command("health", health, "checks", "output")
    add_arg("--fall", type=int, default=HealthRule.fall)
    add_arg("--rise", type=int, default=HealthRule.rise)

    add_arg = add_command("watch", watch, "inbox", "folder")
    add_arg("--kind", choices=STREAMS, required=True)
    add_arg("--every", help='keep running at this interval, such as "1 minute"')
    add_arg("--files", type=int, help="the most files to take into one batch")
    add_arg(
        "--close",
        action="store_true",
        help="the input has ended: wait for no more late rows",
    )

    add_arg = add_command("replay", replay, "table", "folder")
    add_arg("--kind", choices=["grid", "alerts", "health"], required=True)
    add_command("list-unused", list_unused, "table")

    paths = ("catalog", "inbox", "folder")
    add_arg = add_catalog_command("classify-deliveries", classify_deliveries, *paths)
    add_arg("--every", help='keep running at this interval, such as "1 minute"')

    add_arg = add_command("query", query, "tables")
    add_arg(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    add_arg("--output", help="store the result as a Parquet table")
    return parser
