import random
from itertools import permutations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrant.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    bin_count_lower_bound,
    pack_pieces,
)
from quadrant.llm.token_pieces import token_pieces
from quadrant.sources.tables import create_local_dataframe
from tests.compare import assert_rows_equal, to_rows
from tests.llm.texts import documents, generate_text


def count_bins(lengths: list[int], capacity: int) -> int:
    return len(set(pack_best_fit(lengths, capacity)[0]))


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    sequence_lengths: dict[int, int] = {}
    placements = to_rows(packed_df.select("sequence_id", "offset", "length"))
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=6), st.sampled_from([24, 25]))
def test_lower_bound_never_exceeds_optimal_bin_count(lengths, capacity):
    optimal = min(count_bins(list(order), capacity) for order in permutations(lengths))
    assert (
        -(-sum(lengths) // capacity)
        <= bin_count_lower_bound(np.array(lengths), capacity)
        <= optimal
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([35] * 10), 100) == 5
    assert bin_count_lower_bound(np.array([60] * 4 + [45] * 4), 100) == 6


def test_best_fit_selects_fullest_bin():
    bins, offsets = pack_best_fit([6, 7, 3, 4], 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 0], [0, 0, 7, 6])


def test_exchanges_between_partitions_reduce_sequence_count(spark):
    lengths = random.Random(0).choices(range(15, 60), k=3000)
    pieces_df = create_local_dataframe(
        spark, enumerate(lengths), "doc_id bigint, length bigint"
    )
    baseline_df, exchanged_df = (
        pack_pieces(pieces_df, 100, pieces_per_partition=40, max_exchanges=n)
        for n in (0, 2)
    )
    assert_rows_equal(exchanged_df.select("doc_id", "length"), enumerate(lengths))
    assert validate_and_count_sequences(
        exchanged_df, 100
    ) < validate_and_count_sequences(baseline_df, 100)


def test_perfect_packing_has_zero_bound_gap(spark):
    pieces_df = create_local_dataframe(
        spark, [(n,) for n in [7, 3, 6, 4, 10] * 20], "length int"
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert validate_and_count_sequences(packed_df, 10) == 60
    assert to_rows(packed_df.select("bound_gap").distinct()) == [(0,)]


def test_preserves_edge_case_rows_and_handles_conflicting_columns(spark):
    rows = [
        (None, "a", "x"),
        (0, "b", "x"),
        (11, None, "x"),
        (5, "c", "x"),
        (5, "c", "x"),
    ]
    pieces_df = create_local_dataframe(
        spark, rows, "length int, item string, offset string"
    )
    unassigned = [(None, "a", None), (0, "b", None), (11, None, None)]
    packed_df = pack_pieces(pieces_df, 10).select("length", "item", "offset")
    assert_rows_equal(packed_df, [*unassigned, (5, "c", 0), (5, "c", 5)])
    assert pack_pieces(pieces_df.limit(0), 10).isEmpty()


def test_pieces_round_trip_through_assembled_sequences(spark):
    pieces_df = token_pieces(
        documents(spark, [(n, generate_text(n, 3 * n)) for n in range(30)]), 64, 2
    )
    recovered = []
    for _, length, ids, doc_ids, offsets in to_rows(
        assemble_sequences(pack_pieces(pieces_df, 64))
    ):
        spans = zip(doc_ids, offsets, [*offsets[1:], length])
        recovered += [
            (doc_id, ids[4 * start : 4 * end]) for doc_id, start, end in spans
        ]
    assert_rows_equal(pieces_df.select("doc_id", "ids"), recovered)
