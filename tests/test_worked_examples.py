"""Test queries against hand-computed results on small synthetic datasets."""

import pytest

from quadrant.queries import deliveries, evaluation, faces, masks, scrapes
from tests.compare import assert_rows_equal
from tests.odd_rows import at, write_tables

# One tuple per object: (label, model a score, model a prediction, model b prediction).
PREDICTION_ROWS = [
    (1, 0.9, 1, 1),
    (1, 0.4, 0, 1),
    (0, 0.4, 0, 1),
    (0, 0.1, 0, 0),
    (1, 0.4, 0, 0),
]
# One tuple per scrape: (time offset in seconds, up value). Offset 1,200 is midnight.
SCRAPES = [(0, 1), (20, 0), (100, 1), (100, 0), (1190, 1), (1200, 0)]


@pytest.fixture(scope="module")
def worked(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        scored_objects=[
            row
            for i, (label, score, pred_a, pred_b) in enumerate(PREDICTION_ROWS)
            for row in (
                (i, 1, "s", "a", label, score, pred_a),
                (i, 1, "s", "b", label, None, pred_b),
            )
        ],
        up_samples=[(at(ts), "j", "i", up, at(ts)) for ts, up in SCRAPES],
        sky_csv_lines=[
            ("f", i, line, at(0))
            for i, line in enumerate(
                ["a,b,c,d", "1,3000000000,1,", "a,b,c,d", "-2,1,NaN,x", "x,x"]
            )
        ],
        image_files=[(1, "u", at(0), 100, 100, None)],
        face_candidates=[
            (1, 0, 1, 0.9, 0, 0, 0.25, 0.25),
            (1, 1, 1, 0.9, 0.5, 0.5, 0.75, 0.75),
        ],
        cascade_windows=[(1, 0, 0, 25, 50), (1, 1, 1, 25, 25), (1, 50, 50, 25, 51)],
        segment_masks=[
            (1, "large", 0, 0, [(0, 0, 4)]),
            (1, "large", 1, 0, [(5, 0, 4)]),
            (1, "light", 0, 0, [(0, 0, 20)]),
            (1, "light", 1, 0, [(0, 2, 5)]),
        ],
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            evaluation.roc_curve,
            [
                ("s", "a", 0.9, 1, 0, 1 / 3, 0),
                ("s", "a", 0.4, 3, 1, 1, 0.5),
                ("s", "a", 0.1, 3, 2, 1, 1),
            ],
        ),
        (evaluation.best_threshold, [("s", "a", 0.4, 3, 1, 0, 6 / 7, 0.5)]),
        (evaluation.model_agreement, [("s", "a", "b", 5, 2, 1, 1, 1, 0.6)]),
        (
            deliveries.catalog_schema_inference,
            [
                ("f", 0, "a", "int", 2, 0),
                ("f", 1, "b", "bigint", 2, 0),
                ("f", 2, "c", "double", 2, 0),
                ("f", 3, "d", "string", 1, 1),
            ],
        ),
        (
            scrapes.sample_grid,
            [
                ("j", "i", at(0), 0, 2, 0),
                ("j", "i", at(90), 0, 1, 2),
                ("j", "i", at(1170), 1, 1, 35),
                ("j", "i", at(1200), 0, 1, 0),
            ],
        ),
        (
            scrapes.instance_availability,
            [("j", "i", at(-2400), 4, 2, 0.5, 1), ("j", "i", at(1200), 1, 1, 0, 1)],
        ),
        (faces.detector_agreement, [(1, 2, 3, 1, 2)]),
        (masks.mask_model_agreement, [(1, 0, 1, 2, 0.4), (1, 1, None, 0, 0)]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_hand_computed_result(spark, worked, query, expected):
    assert_rows_equal(query(spark, worked), expected)
