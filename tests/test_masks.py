import random

import pytest
from pyspark.sql import functions as F

from quadrant.functions.portions import ARROW_BATCH_BYTES, ARROW_BATCH_CONFIG_KEY
from quadrant.operators.mask_matching import find_best_matches, join_nearby_spans
from quadrant.operators.masks import LAYER_KEY, build_label_map, visible_spans
from quadrant.queries.masks import BEST_MATCHES_SQL, OWNER_SPANS_SQL
from quadrant.schemas import TABLE_SCHEMAS
from quadrant.sources.tables import read_table, create_local_dataframe
from tests.compare import assert_matches_sql, assert_rows_equal

INT32_BOUNDS = (-(2**31), 2**31 - 1)


def test_label_map_prefers_smallest_then_latest_mask_for_any_span_length(spark):
    masks = [
        (1, "large", 1, 100, [(0, *INT32_BOUNDS)]),
        (1, "large", 2, 5, [(0, 0, 6)]),
        (1, "large", 3, 5, [(0, 4, 7), (0, 7, 9)]),
    ]
    actual_df = build_label_map(
        create_local_dataframe(spark, masks, TABLE_SCHEMAS["segment_masks"])
    )
    expected = [(INT32_BOUNDS[0], 0, 1), (0, 4, 2), (4, 9, 3), (9, INT32_BOUNDS[1], 1)]
    assert_rows_equal(actual_df.select("x0", "x1", "mask_id"), expected)


def test_label_map_is_complete_with_bounded_arrow_batches(spark, setting):
    setting("spark.sql.shuffle.partitions", "1")
    spark.conf.unset(ARROW_BATCH_CONFIG_KEY)
    span_expr = "struct(y, 0 AS x0, int(9 - 5 * (id % 2)) AS x1)"
    masks_df = spark.range(1000).selectExpr(
        "id div 2 AS image_id",
        "'large' AS model",
        "id % 2 AS mask_id",
        "1 AS area",
        f"transform(sequence(1, 500), y -> {span_expr}) AS spans",
    )
    actual_df = (
        build_label_map(masks_df).groupBy("image_id", "x0", "x1", "mask_id").count()
    )
    assert_rows_equal(
        actual_df,
        [(n, *span, 500) for n in range(500) for span in ((0, 4, 1), (4, 9, 0))],
    )
    assert spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) == str(ARROW_BATCH_BYTES)


def test_per_row_fallback_is_exact_for_images_with_many_masks(spark, odd_tables):
    visible_df = visible_spans(
        read_table(spark, odd_tables, "segment_masks"), max_stack=2
    )
    actual_df = visible_df.select(*LAYER_KEY, F.inline("spans"), "mask_id")
    assert_matches_sql(actual_df, OWNER_SPANS_SQL, odd_tables)


@pytest.mark.usefixtures("tiny_pieces")
def test_indexed_matching_is_exact_for_images_with_many_masks(spark, tables):
    actual_df = find_best_matches(
        read_table(spark, tables, "segment_masks"), "large", "light", max_masks=2
    )
    actual_df = actual_df.withColumnRenamed("match_id", "light_mask_id")
    assert_matches_sql(actual_df, BEST_MATCHES_SQL, tables)


@pytest.mark.parametrize("n_masks", [5000, 20_000])
def test_candidate_pairs_in_long_row_scale_with_overlap_count(spark, n_masks):
    def build_spans(side: str):
        short_df = spark.range(n_masks).selectExpr(
            "0", "id", "int(4 * id)", "int(4 * id + 4)"
        )
        wide_df = create_local_dataframe(
            spark, [(0, -1, *INT32_BOUNDS)], "y int, id bigint, x0 int, x1 int"
        )
        return short_df.union(wide_df).toDF(
            "y", f"{side}_id", f"{side}_x0", f"{side}_x1"
        )

    n_overlaps = 3 * n_masks + 1
    assert (
        n_overlaps
        <= join_nearby_spans(build_spans("a"), build_spans("b"), ["y"], [2, 32]).count()
        < 4 * n_masks
    )


def test_salted_tile_join_finds_overlaps_for_all_span_lengths(spark, monkeypatch):
    monkeypatch.setattr("quadrant.operators.mask_matching.PROBES_PER_TILE", 5)
    rng = random.Random(0)
    starts = [rng.randrange(-200, 200) for _ in range(300)]
    spans = [
        (0, n, x0, x0 + int(2 ** rng.uniform(0, 8))) for n, x0 in enumerate(starts)
    ]
    left_df, right_df = (
        create_local_dataframe(
            spark, spans, f"y int, {s}_id int, {s}_x0 int, {s}_x1 int"
        )
        for s in "ab"
    )
    overlaps_df = join_nearby_spans(left_df, right_df, ["y"], [2, 4, 6, 8]).where(
        "a_x0 < b_x1 AND b_x0 < a_x1"
    )
    expected = [
        (a[1], b[1]) for a in spans for b in spans if a[2] < b[3] and b[2] < a[3]
    ]
    assert_rows_equal(overlaps_df.select("a_id", "b_id").distinct(), expected)
