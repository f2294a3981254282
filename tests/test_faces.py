"""Test non-max suppression and window grouping against brute-force reference implementations."""

import math
import random
from collections import defaultdict

import pytest

from quadrant.operators.cascade import group_windows
from quadrant.operators.detections import NmsConfig, non_max_suppression, to_pixels
from quadrant.operators.findings import compare_detectors
from quadrant.queries import faces
from quadrant.schemas import TABLE_SCHEMAS
from quadrant.sources.tables import read_table, read_tables, create_local_dataframe
from tests.compare import assert_matches_sql, assert_rows_equal, reference_iou, to_rows


def reference_non_max_suppression(
    candidates: list[tuple], config: NmsConfig
) -> list[tuple]:
    candidate_counts = defaultdict(int)
    selected = defaultdict(list)
    eligible = {
        row
        for row in candidates
        if row[2] != 0
        and 0.01 < row[3] < math.inf
        and all(abs(coord) <= 10 for coord in row[4:])
    }
    for image_id, det_id, class_id, confidence, *box in sorted(
        eligible, key=lambda r: (-r[3], r[1])
    ):
        candidate_counts[image_id, class_id] += 1
        same_class_boxes = [
            other[3:] for other in selected[image_id] if other[1] == class_id
        ]
        is_unsuppressed = all(
            reference_iou(box, other_box) <= config.max_overlap
            for other_box in same_class_boxes
        )
        if (
            candidate_counts[image_id, class_id] <= config.candidates_per_class
            and is_unsuppressed
        ):
            selected[image_id].append((det_id, class_id, confidence, *box))
    return [
        (image_id, det_id, rank, *rest)
        for image_id, boxes in selected.items()
        for rank, (det_id, *rest) in enumerate(boxes[: config.boxes_per_image], start=1)
    ]


@pytest.mark.parametrize("settings", [NmsConfig(), NmsConfig(0.01, 60, 0.2, 15)])
def test_non_max_suppression_matches_reference(spark, tables, settings):
    candidates_df = read_table(spark, tables, "face_candidates")
    expected = reference_non_max_suppression(to_rows(candidates_df), settings)
    assert_rows_equal(non_max_suppression(candidates_df, settings), expected)


def test_network_detector_returns_high_confidence_nms_boxes_in_pixels(spark, tables):
    candidates_df, files_df = read_tables(
        spark, tables, "face_candidates", "image_files"
    )
    sizes = {row[0]: row[3:5] * 2 for row in to_rows(files_df) if None not in row[3:5]}
    face_rows = [row for row in to_rows(candidates_df) if row[2] == 1]
    expected = [
        (
            image_id,
            det_id,
            rank,
            score,
            *(int(coord * size) for coord, size in zip(box, sizes[image_id])),
        )
        for image_id, det_id, rank, _, score, *box in reference_non_max_suppression(
            face_rows, NmsConfig()
        )
        if score >= 0.85 and image_id in sizes
    ]
    assert_rows_equal(faces.detect_faces_network(spark, tables), expected)


def test_pixel_coordinates_are_truncated_toward_zero(spark):
    box_df = create_local_dataframe(
        spark, [(1, 0, 1, 1, -0.17, 0.17, 1.29, 0)], TABLE_SCHEMAS["face_candidates"]
    )
    size_df = create_local_dataframe(
        spark, [(1, 10, 10)], "image_id bigint, width int, height int"
    )
    assert_rows_equal(to_pixels(box_df, size_df), [(1, 0, 1, -1, 1, 12, 0)])


def group_windows_by_flood_fill(windows: list[tuple]) -> list[tuple]:
    def are_neighbours(a: tuple, b: tuple) -> bool:
        image_id_diff, dx, dy, dw, dh = (
            a_value - b_value for a_value, b_value in zip(a, b)
        )
        max_edge_diff = max(map(abs, (dx, dy, dx + dw, dy + dh)))
        return image_id_diff == 0 and 10 * max_edge_diff <= min(a[3], b[3]) + min(
            a[4], b[4]
        )

    unvisited, groups = {window for window in windows if min(window[3:]) > 0}, []
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbours = {other for other in unvisited if are_neighbours(member, other)}
            unvisited -= neighbours
            group += neighbours
        image_id, x, y, w, h = (
            math.floor(sum(values) / len(group) + 0.5) for values in zip(*group)
        )
        groups.append((image_id, x, y, x + w, y + h, len(group)))
    return groups


@pytest.mark.parametrize("max_list", [10_000, 20])
def test_list_and_grid_window_grouping_match_reference(spark, tables, max_list):
    windows_df = read_table(spark, tables, "cascade_windows")
    expected = [
        group
        for group in group_windows_by_flood_fill(to_rows(windows_df))
        if group[-1] > 5
    ]
    assert expected
    assert_rows_equal(group_windows(windows_df, max_list=max_list), expected)


def test_cascade_detector_returns_groups_with_more_than_five_windows(spark, odd_tables):
    groups = group_windows_by_flood_fill(
        to_rows(read_table(spark, odd_tables, "cascade_windows"))
    )
    assert_rows_equal(
        faces.detect_faces_cascade(spark, odd_tables), [g for g in groups if g[-1] > 5]
    )


@pytest.mark.usefixtures("tiny_pieces")
def test_grid_grouping_merges_groups_connected_by_single_window_pair(spark):
    rng = random.Random(0)
    windows = [
        (1, *(rng.randrange(100, end) for end in (400, 400, 250, 250)))
        for _ in range(300)
    ]
    windows += [
        (1, *(value + rng.randint(-6, 6) for value in row[1:])) for row in windows * 2
    ]
    windows_df = create_local_dataframe(
        spark, windows, TABLE_SCHEMAS["cascade_windows"]
    )
    expected = group_windows_by_flood_fill(windows)
    assert len(expected) > 10
    assert_rows_equal(
        group_windows(windows_df, min_neighbours=0, max_list=10), expected
    )


@pytest.mark.usefixtures("tiny_pieces")
def test_detector_comparison_is_exact_for_images_with_many_boxes(spark, tables):
    inputs = read_tables(
        spark, tables, "image_files", "face_candidates", "cascade_windows"
    )
    result_df = compare_detectors(*inputs, max_boxes=20)
    assert_matches_sql(result_df, faces.DETECTOR_AGREEMENT_SQL, tables)
