import math

import numpy as np
import pytest

from quadrant.llm import queries
from quadrant.llm.neighbours import build_index, nearest_neighbours
from quadrant.sources.tables import create_local_dataframe
from tests.compare import assert_rows_equal, to_rows, run_sql

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(
    vectors: dict[int, list], query_ids: list[int], k: int = 10
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(v, vectors[query_id]), n)
            for n, v in vectors.items()
            if n != query_id
        )
        neighbours += [
            (query_id, rank, n, score)
            for rank, (score, n) in enumerate(candidates[:k], 1)
        ]
    return neighbours


def recall(
    actual: list[tuple], vectors: dict[int, list], query_ids: list[int]
) -> float:
    expected = brute_force_neighbours(vectors, query_ids)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


@pytest.mark.parametrize(
    "layout", [{}, {"rows_per_shard": 2500, "queries_per_block": 30}]
)
def test_recall_on_random_vectors(spark, layout):
    values = np.random.default_rng(0).normal(size=(8000, 64)).astype(np.float32)
    vectors = dict(enumerate(values.tolist()))
    df = create_local_dataframe(spark, vectors.items(), SCHEMA)
    result_df = nearest_neighbours(
        build_index(df), df.where("vec_id % 100 = 0"), **layout
    )
    assert recall(to_rows(result_df), vectors, list(range(0, 8000, 100))) >= 0.9


def test_recall_in_dense_cluster_indistinguishable_by_pivots(spark):
    values = np.random.default_rng(0).normal(size=(6000, 32))
    values[::3] = values[0] + values[::3] / 10_000
    vectors = dict(enumerate(values.astype(np.float32).tolist()))
    df = create_local_dataframe(spark, vectors.items(), SCHEMA)
    result_df = nearest_neighbours(build_index(df), df.where("vec_id % 300 = 0"))
    assert recall(to_rows(result_df), vectors, list(range(0, 6000, 300))) == 1


def test_duplicate_vectors_break_ties_by_id_across_shards(spark):
    vectors = {n: [1.0, 2.0] if n % 3 == 0 else [n, -n] for n in range(900)}
    df = create_local_dataframe(spark, vectors.items(), SCHEMA)
    result_df = nearest_neighbours(
        build_index(df), df.where("vec_id = 600"), rows_per_shard=200
    )
    assert_rows_equal(result_df, brute_force_neighbours(vectors, [600]))


@pytest.mark.parametrize("prefix_length", [3, 96, 300])
def test_odd_dimension_duplicates_tie_for_any_prefix_length(spark, prefix_length):
    values = np.random.default_rng(0).normal(size=(4500, 37)).astype(np.float32)
    values[::3] = values[1] + 0.01
    vectors = dict(enumerate(values.tolist()))
    df = create_local_dataframe(spark, vectors.items(), SCHEMA)
    index = build_index(df, prefix_length=prefix_length)
    assert_rows_equal(
        nearest_neighbours(index, df.where("vec_id = 1")),
        brute_force_neighbours(vectors, [1]),
    )


def test_handles_invalid_rows_duplicates_and_conflicting_columns(spark):
    valid = {1: [1.0, 0.0], 2: [0.0, 2.0], -3: [4.0, 4.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *valid.items(),
        (2, [0.0, 2.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, 10),
    ]
    df = create_local_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "'extra' AS vector", "0 AS score"
    )
    assert_rows_equal(
        nearest_neighbours(build_index(df), df),
        brute_force_neighbours(valid, list(valid)),
    )
    assert nearest_neighbours(build_index(df.limit(0)), df).isEmpty()


def test_nearest_embeddings_query_recall(spark, larger_tables):
    vectors = dict(
        to_rows(run_sql("SELECT vec_id, embedding FROM embeddings", larger_tables))
    )
    actual = to_rows(queries.nearest_embeddings(spark, larger_tables))
    assert recall(actual, vectors, [n for n in vectors if n % 100 == 0]) >= 0.9
