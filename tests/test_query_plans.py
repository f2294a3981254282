"""Tests for physical plan properties that determine whether a query scales on a cluster."""

import re

import pytest

from quadrant.operators.deliveries import infer_types
from quadrant.operators.requests import parse_responses
from quadrant.queries import (
    catalog,
    evaluation,
    faces,
    health,
    hits,
    pictures,
    scrapes,
    words,
)
from quadrant.queries.deliveries import catalog_csv_ingest
from quadrant.sources.tables import read_table
from quadrant.sources.workspace import stored
from tests.compare import get_query_plan


@pytest.mark.usefixtures("tiny_pieces")
@pytest.mark.parametrize(
    "query",
    [
        catalog.stratified_folds,
        evaluation.roc_curve,
        evaluation.model_agreement,
        faces.detector_agreement,
        health.server_health_transitions,
        hits.hit_sequence,
        scrapes.alert_rule_backfill,
        words.token_rule_differences,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_tables, query):
    plan = get_query_plan(query(spark, sample_tables))
    assert not re.search("Python|MapInArrow|CartesianProduct|NestedLoopJoin", plan)


def test_label_filter_is_pushed_down_to_scan(spark, sample_tables):
    plan = get_query_plan(scrapes.instance_down_alerts(spark, sample_tables))
    assert "EqualTo(job,services)" in plan and "received_at" not in plan


def test_images_without_detections_prunes_content_and_spans_columns(
    spark, sample_tables
):
    plan = get_query_plan(pictures.images_without_detections(spark, sample_tables))
    assert not re.search("content|spans", plan)


@pytest.mark.parametrize(
    "query", [words.top_words_per_book, faces.suppress_overlapping_boxes]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_tables, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(query(spark, sample_tables))
    )


@pytest.mark.parametrize(
    "query", [catalog.standard_scale, catalog.hash_split, pictures.score_images_batch]
)
def test_row_wise_jobs_do_not_shuffle(spark, sample_tables, query):
    assert "Exchange" not in get_query_plan(query(spark, sample_tables))


def count_shuffles_with_column(plan: str, column_pattern: str) -> int:
    """Count the shuffles in ``plan`` with an input column matching ``column_pattern``."""
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    return sum(
        bool(re.search(rf"\b({column_pattern})#", columns))
        for columns in shuffle_inputs
    )


def test_payloads_are_not_shuffled_without_duplicate_requests(spark, sample_tables):
    requests_df = stored(read_table(spark, sample_tables, "image_requests").distinct())
    assert (
        count_shuffles_with_column(
            get_query_plan(parse_responses(requests_df)), "payload"
        )
        == 0
    )


def test_type_inference_shuffles_only_first_lines_per_task(spark, sample_tables):
    types_df = infer_types(read_table(spark, sample_tables, "sky_csv_lines"))
    assert (
        count_shuffles_with_column(get_query_plan(types_df), "file_name")
        > count_shuffles_with_column(get_query_plan(types_df), "line|field")
        == 0
    )
