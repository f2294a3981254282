import math
import random

import numpy as np
import pytest

from quadrant.llm import queries
from quadrant.llm.substrings import remove_repeated_passages
from quadrant.llm.super_kmers import SLOT_BITS, find_minimiser_runs
from tests.compare import assert_matches_sql, to_rows
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, generate_text


def brute_force(rows: list[tuple], ngram_size: int) -> list[tuple]:
    first_doc_ids: dict[tuple, float] = {}
    results = []
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_ids.setdefault(
                    tuple(words[start : start + ngram_size]), doc_id
                )
                != doc_id
            ):
                removed.update(range(start, start + ngram_size))
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        results.append((doc_id, remaining_words, len(words), len(removed)))
    return results


def assert_matches_brute_force(result_df, rows: list[tuple], ngram_size: int) -> None:
    actual = [
        (doc_id, text.encode().split(), *rest[:2])
        for doc_id, text, *rest in to_rows(result_df)
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, ngram_size), key=repr)


def test_removes_duplicate_passages_from_all_but_first_document(spark):
    passage = generate_text(9, 50).split()
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(
            (
                60 + n,
                " ".join(
                    [generate_text(n + 20, 30), *passage, generate_text(n + 40, n)]
                ),
            )
            for n in range(9)
        ),
        (70, " ".join(passage[:49]) + " almost"),
        (71, "\n\t".join(passage * 2)),
        (72, "again " * 60 + generate_text(1, 200_000)[-900:]),
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows, "row_id", "runs", "n_words")
    )
    assert_matches_brute_force(result_df, rows, 50)


@pytest.mark.parametrize(
    ("minimiser_words", "runs_per_bucket"), [(3, 2000), (2, 7), (20, 1)]
)
def test_handles_small_vocabulary_with_skewed_minimisers(
    spark, minimiser_words, runs_per_bucket
):
    rng = random.Random(minimiser_words)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(80)]
    rows = list(enumerate(texts + texts[:5] * 8))
    result_df = remove_repeated_passages(
        documents(spark, rows),
        8,
        minimiser_words=minimiser_words,
        runs_per_bucket=runs_per_bucket,
    )
    assert_matches_brute_force(result_df, rows, 8)


def test_preserves_whitespace_in_remaining_text(spark):
    result_df = remove_repeated_passages(
        documents(spark, [(1, "a b c"), (2, " x\ta\nb  c y\nz")]), 3
    )
    deduplicated_row = (2, " x\ty\nz", 6, 3, [{"start": 1, "end": 4}])
    assert sorted(to_rows(result_df)) == [(1, "a b c", 3, 0, []), deduplicated_row]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_minimiser_runs_span_many_windows_up_to_limit():
    texts = [generate_text(0, 5000).encode(), b"too short", b"same " * 1000]
    text_indices, runs = find_minimiser_runs(
        texts, 50, 8, np.zeros(1 << SLOT_BITS, np.uint8)
    )
    assert np.bincount(text_indices, runs["n_windows"]).tolist() == [4951, 0, 951]
    assert runs["n_windows"].mean() > 18 and runs["n_windows"].max() == 43


def test_deduplicated_passages_query_matches_sql(spark, sample_tables):
    result_df = queries.deduplicated_passages(spark, sample_tables)
    assert_matches_sql(result_df, queries.KEPT_WORDS_SQL, sample_tables)
