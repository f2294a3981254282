from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from quadrant.llm.digests import (
    HEADER_BYTES,
    MULTIPLIERS,
    digest_distance,
    digest,
    digest_similarity,
)
from quadrant.sources.tables import create_local_dataframe
from tests.compare import to_rows
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, generate_text


def plain_body(text: str) -> str:
    data, counts = text.encode() + bytes(4), [0] * 256
    for pos in range(len(data) - 4):
        for (a, b), multiplier in zip(
            combinations(range(1, 5), 2), MULTIPLIERS.ravel().tolist()
        ):
            triplet = data[pos] | data[pos + a] << 8 * a | data[pos + b] << 8 * b
            counts[triplet * multiplier % 2**64 >> 56] += 1
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    codes = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    return f"{int(codes, 4):0128x}"


def test_digest_body_encodes_bucket_quartiles(spark):
    texts = ["", "a", "é😀 short", generate_text(0, 1500)]
    actual = to_rows(documents(spark, list(enumerate(texts))).select(digest("text")))
    assert [value[2 * HEADER_BYTES :] for (value,) in actual] == list(
        map(plain_body, texts)
    )


def test_digests_are_equal_iff_texts_are_equal(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS, "digest").repartition(3)
    actual = to_rows(docs_df.select("text", digest("text")))
    pairs = {(text or "", value) for text, value in actual}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert documents(spark, []).select(digest("text")).isEmpty()


def test_similarity_decreases_with_replaced_fraction(spark):
    fractions = [0, 0.02, 0.5, 1]
    texts = [
        (generate_text(n, 500)[:2000], generate_text(n + 100, 500)[:2000])
        for n in range(20)
    ]
    rows = [
        (a, a[: int(2000 * (1 - f))] + b[: int(2000 * f)])
        for a, b in texts
        for f in fractions
    ]
    pairs_df = create_local_dataframe(spark, rows, "a string, b string")
    scores = np.reshape(
        to_rows(pairs_df.select(digest_similarity(digest("a"), digest("b")))), (-1, 4)
    )
    assert (scores[:, 0] == 1).all() and (np.diff(scores[:, :3]) < 0).all()
    assert (scores[:, 2] > scores[:, 3]).mean() >= 0.9


def test_distance_is_bounded_symmetric_and_null_for_invalid_digests(spark):
    low, high = "00" * 68, "ff" * 68
    one_bucket = low[:-1] + "3"
    rows = [
        (low, low),
        (low, one_bucket),
        (one_bucket, low),
        (low, high),
        (low, None),
        ("x", low),
    ]
    pairs_df = create_local_dataframe(spark, rows, "a string, b string")
    actual = to_rows(pairs_df.select(digest_distance(F.col("a"), "b")))
    assert actual == [(0,), (6,), (6,), (512,), (None,), (None,)]
