import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quadrant.functions.sets import union_sets
from quadrant.llm import queries
from quadrant.llm.bit_slices import find_hamming_pairs
from quadrant.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from quadrant.sources.tables import create_local_dataframe
from tests.compare import assert_rows_equal, to_rows, run_sql
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, generate_text


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_adjacency(values: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count(values[:, None] ^ values) <= radius


def reference_groups(rows: list[tuple], radius: int = 2) -> list[tuple]:
    values = np.array([reference_fingerprint(text) for _, text in rows], np.uint64)
    labels = union_sets(
        np.arange(len(rows)), *np.nonzero(reference_adjacency(values, radius))
    )
    ids = [doc_id for doc_id, _ in rows]
    component_ids = [
        min(
            (n for n, other in zip(ids, labels) if other == label and n is not None),
            default=None,
        )
        for label in labels
    ]
    return list(zip(ids, values.tolist(), component_ids))


def clustered_fingerprints(count: int) -> np.ndarray:
    """Generate fingerprints by random walks of 1-4 bit flips, forming chains and skewed buckets."""
    rng = random.Random(0)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice(values) ^ flip_mask)
    return np.unique(np.array(values, np.uint64))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_hamming_pairs_match_brute_force(radius):
    values = np.repeat(clustered_fingerprints(800), 2)
    buckets = np.searchsorted(
        [1, 3, 64, 65, 200, 1400], np.arange(len(values)), "right"
    )
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    actual = [
        pair
        for a, b in find_hamming_pairs(values, bucket_ends, radius)
        for pair in zip(a, b)
    ]
    expected = np.triu(
        reference_adjacency(values, radius) & (buckets[:, None] == buckets), 1
    )
    assert sorted(actual) == list(zip(*np.nonzero(expected)))


@pytest.mark.parametrize("bucket_size", [10_000, 40])
def test_splitting_skewed_buckets_preserves_connected_components(spark, bucket_size):
    values = clustered_fingerprints(1500)
    df = create_local_dataframe(
        spark, zip(values.view(np.int64).tolist()), "fingerprint bigint"
    )
    edges = np.array(to_rows(link_fingerprints(df, 2, bucket_size))).view(np.uint64)
    actual = union_sets(np.arange(len(values)), *np.searchsorted(values, edges).T)
    assert (
        actual
        == union_sets(
            np.arange(len(values)), *np.nonzero(reference_adjacency(values, 2))
        )
    ).all()


@pytest.fixture(scope="module")
def copies() -> list[tuple]:
    base_text = generate_text(7, 2000)
    near_duplicates = [
        (100 + n, f"{base_text.upper()} {generate_text(n, n)}") for n in range(40)
    ]
    exact_duplicates = [(200 + n, generate_text(8, 30)) for n in range(100)]
    return [
        *EDGE_CASE_DOCUMENTS,
        *near_duplicates,
        *exact_duplicates,
        *[(None, "no id at all")] * 2,
    ]


def test_near_duplicate_groups_match_brute_force(spark, copies):
    actual = to_rows(
        near_duplicate_groups(documents(spark, copies, "fingerprint", "component"))
    )
    unsigned = [
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ]
    assert sorted(unsigned, key=repr) == sorted(reference_groups(copies), key=repr)


def test_deduplication_keeps_one_row_per_group(spark, copies):
    deduplicated_df = drop_near_duplicates(documents(spark, copies, "row", "row_id"))
    expected = {
        row
        for row, (n, _, min_id) in zip(copies, reference_groups(copies))
        if n == min_id
    }
    assert len(expected) < 45
    assert_rows_equal(deduplicated_df, [(*row, "extra", "extra") for row in expected])


def test_tie_breaking_is_independent_of_row_order(spark):
    tied_rows = [
        (doc_id, generate_text(doc_id or 0, 30), f"src{n}")
        for doc_id in (5, None)
        for n in range(9)
    ]
    schema = "doc_id bigint, text string, source string"
    deduplicated = to_rows(
        drop_near_duplicates(create_local_dataframe(spark, tied_rows, schema))
    )
    assert len(deduplicated) == 2 and set(deduplicated) < set(tied_rows)
    assert_rows_equal(
        drop_near_duplicates(create_local_dataframe(spark, tied_rows[::-1], schema)),
        deduplicated,
    )


def test_simhash_groups_query_matches_reference(spark, sample_tables):
    rows = to_rows(run_sql("SELECT doc_id, text FROM documents", sample_tables))
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in reference_groups(rows)
    ]
    assert_rows_equal(queries.simhash_groups(spark, sample_tables), expected)
