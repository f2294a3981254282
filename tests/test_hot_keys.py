"""Tests for the skew-handling operators, checked against plain Python reference results."""

import bisect
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quadrant.operators import ordering
from quadrant.operators.components import connected_components
from quadrant.operators.ordering import OrderedGroups, with_bucket_index
from quadrant.operators.skew import (
    broadcast_if_small,
    broadcast_or_salt,
    split_oversized_groups,
)
from quadrant.sources.tables import create_local_dataframe
from tests.compare import assert_rows_equal, get_query_plan, to_rows

pytestmark = pytest.mark.usefixtures("tiny_pieces")

SCHEMA = "key string, position int, amount int, mark int"


def generate_skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b", "c"]
    marks = [None] * 60 + [1, 2, 3]
    return [
        (rng.choice(keys), n, rng.randint(-3, 9), rng.choice(marks)) for n in range(900)
    ]


@pytest.mark.parametrize("by", [["key"], []])
def test_chunked_window_functions_match_sequential_scan(spark, by):
    rows = generate_skewed_rows()
    expected = []
    for row in rows:
        group = [other for other in rows if not by or other[0] == row[0]]
        index = group.index(row)
        previous_marks = [None, *(other[3] for other in group[:index] if other[3])]
        running_sum = sum(other[2] for other in group[: index + 1])
        next_position = group[index + 1][1] if index + 1 < len(group) else None
        total = sum(other[2] for other in group)
        marks = (previous_marks[-1], row[3] or previous_marks[-1])
        expected.append((*row, running_sum, total, *marks, next_position))

    actual = OrderedGroups.of(
        create_local_dataframe(spark, rows, SCHEMA), by, ["position"]
    ).scan(
        running=ordering.running_sum(F.col("amount")),
        total=ordering.total(F.col("amount")),
        earlier_mark=ordering.previous_non_null(F.col("mark")),
        latest_mark=ordering.last_non_null(F.col("mark")),
        next_position=ordering.next_value(F.col("position")),
    )
    assert_rows_equal(actual.rows(), expected)


def test_sums_propagate_across_all_null_chunks(spark):
    df = create_local_dataframe(spark, generate_skewed_rows(), SCHEMA)
    mark = F.col("mark")
    ordered = OrderedGroups.of(df, ["key"], ["position"])
    actual_df = ordered.scan(
        running=ordering.running_sum(mark), total=ordering.total(mark)
    ).rows()
    window_exprs = [
        f"sum(mark) OVER (PARTITION BY key {order})"
        for order in ("ORDER BY position", "")
    ]
    assert_rows_equal(actual_df, to_rows(df.selectExpr("*", *window_exprs)))


def test_window_functions_in_one_scan_share_shuffles(spark):
    ordered = OrderedGroups.of(
        create_local_dataframe(spark, generate_skewed_rows(), SCHEMA),
        ["key"],
        ["position"],
    )
    amount = F.col("amount")
    one_function = {"before": ordering.previous_non_null(amount)}
    three_functions = one_function | {
        "after": ordering.next_value(amount),
        "total": ordering.total(amount),
    }
    plans = [
        get_query_plan(ordered.scan(**functions).rows())
        for functions in (one_function, three_functions)
    ]
    assert plans[0].count("Exchange") == plans[1].count("Exchange")


def test_hot_key_row_numbering_is_distributed_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ordered = OrderedGroups.of(
        create_local_dataframe(spark, generate_skewed_rows(), SCHEMA),
        ["key"],
        ["position"],
    )
    numbered_df = ordered.scan(place=ordering.running_sum(F.lit(1))).rows()
    rows_per_partition = Counter(
        row.task
        for row in numbered_df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == "hot"
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


@pytest.mark.parametrize("n_cuts", [1, 2, 7, 8])
def test_bucket_index_matches_binary_search(spark, n_cuts):
    boundaries = [0, 2, 2, 5, 6, 8, 9, 11][:n_cuts]
    df = spark.range(-1, 13).withColumn("cuts", F.lit(boundaries))
    actual_df = with_bucket_index(df, "passed", "id", "cuts", n_cuts).drop("cuts")
    assert_rows_equal(
        actual_df,
        [(value, bisect.bisect(boundaries, value)) for value in range(-1, 13)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(("max_rows", "is_salted"), [(3, False), (2, True)])
def test_broadcast_or_salted_join_matches_plain_join(spark, how, max_rows, is_salted):
    df = create_local_dataframe(spark, generate_skewed_rows(), SCHEMA)
    lookup_df = create_local_dataframe(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "key string, found int"
    )
    joined_df = broadcast_or_salt(df, lookup_df, ["key"], ["position"], how, max_rows)
    assert ("_salt" in get_query_plan(joined_df)) == is_salted
    assert_rows_equal(joined_df, to_rows(df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("broadcast_rows", [2, 1])
def test_splits_oversized_groups_by_exact_row_count(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("quadrant.operators.skew.BROADCAST_ROWS", broadcast_rows)
    regular_rows = [("b",)] * 3
    oversized_rows = [("a",)] * 4 + [("hot",)] * 100
    df = create_local_dataframe(spark, regular_rows + oversized_rows, "key string")
    regular_df, oversized_df = split_oversized_groups(df, ["key"], max_rows=3)
    assert_rows_equal(regular_df, regular_rows)
    assert_rows_equal(oversized_df, oversized_rows)
    assert split_oversized_groups(df, ["key"], max_rows=100)[1] is None


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_tables_within_row_limit(
    spark, setting, max_rows, is_broadcast
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("max_edges", [1000, 20])
def test_connected_components_of_chain_and_star_graphs(spark, max_edges):
    chain, star = range(100), range(200, 260)
    edges = [
        *zip(chain, chain[1:]),
        *((200, node) for node in star),
        (301, 300),
        (300, 301),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), max_edges
    )
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert_rows_equal(
        members_df.drop("component"), [[list(chain)], [list(star)], [[300, 301]]]
    )
