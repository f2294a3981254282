"""Near-duplicate detection with SimHash fingerprints."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from quadrant.functions.sets import union_sets
from quadrant.llm.batches import map_texts, rebatch_by_key
from quadrant.llm.bit_slices import BITS, find_hamming_pairs
from quadrant.llm.corpus import ROW_KEY_COLUMNS, row_key
from quadrant.operators.components import connected_components
from quadrant.operators.skew import (
    broadcast_if_small,
    broadcast_or_salt,
    split_oversized_groups,
    spread,
)
from quadrant.sources.workspace import stored

FINGERPRINTS_PER_BUCKET = 16_384
SHINGLES_PER_STEP = 8192


def simhash(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle's words are joined by a
    space, and shingles are weighted by frequency. A text shorter than ``shingle_words`` is a single
    shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words, seed) for text in texts], pa.int64()
        )

    return map_texts(text, lambda: compute_fingerprints, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``radius``; no pair is missed.
    ``component_id`` is the smallest id in the row's connected component, including its own.

    Null and empty texts all have fingerprint 0, so they share a group. Duplicate rows are
    preserved. Null ids are skipped when choosing ``component_id``, which is null only if every id
    in the group is. Other columns are ignored, and empty input produces empty output.
    """
    labelled = _assign_components(docs, radius, shingle_words, id_column, text_column)
    component_id = F.coalesce("first_id", "doc_id").alias("component_id")
    return labelled.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept. Ties from duplicate or all-null ids are broken by the
    lowest row hash, so results are deterministic across reruns and task retries. All columns are
    preserved, regardless of their names.
    """
    members = _assign_components(docs, radius, shingle_words, id_column, text_column)
    members = members.where("component IS NOT NULL")
    has_min_id = F.col("doc_id").eqNullSafe(F.col("first_id"))
    candidates = members.where(has_min_id)
    tied_groups = candidates.groupBy("component").count().where("count > 1")
    tied_keys = (
        candidates.select(*ROW_KEY_COLUMNS, "component")
        .distinct()
        .join(tied_groups, "component", "semi")
    )
    tied_keys = stored(tied_keys)
    drop_keys = (
        members.where(~has_min_id)
        .select(*ROW_KEY_COLUMNS)
        .union(tied_keys.select(*ROW_KEY_COLUMNS))
    )

    rows = docs.select(*row_key(id_column, text_column), F.struct("*").alias("row"))
    deduped = rows.join(
        broadcast_if_small(drop_keys), list(ROW_KEY_COLUMNS), "anti"
    ).select("row")
    if not tied_keys.isEmpty():
        tied_rows = rows.join(broadcast_if_small(tied_keys), list(ROW_KEY_COLUMNS))
        min_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduped = deduped.union(
            tied_rows.groupBy("component").agg(min_hash_row).select("row")
        )
    return deduped.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_size: int = FINGERPRINTS_PER_BUCKET
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct near-duplicate ``fingerprint`` values.

    Each task reduces a bucket's matching pairs to one edge per matched fingerprint before emitting
    them. The connected components are the same as for the full set of pairs.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", FINGERPRINTS_PER_BUCKET):
            values = batch["fingerprint"].to_numpy()
            buckets = batch["bucket"].to_numpy()
            roots = np.arange(len(values))
            for a, b in find_hamming_pairs(
                values, np.searchsorted(buckets, buckets, "right"), radius
            ):
                roots = union_sets(roots, a, b)
            has_edge = values != values[roots]
            yield pa.record_batch({"a": values[has_edge], "b": values[roots[has_edge]]})

    buckets = _assign_buckets(fingerprints, radius, max(bucket_size, 2**radius))
    sorted_buckets = spread(buckets, "bucket").sortWithinPartitions("bucket")
    return sorted_buckets.mapInArrow(build_edges, "a bigint, b bigint")


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_digest, shingles, repeat(seed))
    bit_counts = np.zeros(BITS, np.int64)
    while chunk := b"".join(islice(hashes, SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority = 2 * bit_counts > len(words) - width + 1
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def _assign_components(
    docs: DataFrame, radius: int, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    """Return row keys, ids and fingerprints, plus component and minimum id for multi-row groups."""
    rows = stored(
        docs.select(
            *row_key(id_column, text_column),
            F.col(id_column).cast("bigint").alias("doc_id"),
            simhash(text_column, shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = stored(
        rows.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
        )
    )
    labels = connected_components(link_fingerprints(fingerprints, radius))
    members = (
        fingerprints.join(
            labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .where("component IS NOT NULL OR n > 1")
        .selectExpr(
            "fingerprint", "doc_id", "coalesce(component, fingerprint) AS component"
        )
    )
    members = stored(members)
    min_ids = members.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    groups = broadcast_or_salt(
        members.drop("doc_id"), min_ids, ["component"], ["fingerprint"]
    )
    return broadcast_or_salt(
        rows, groups, ["fingerprint"], spread_by=ROW_KEY_COLUMNS, how="left"
    )


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Build buckets of at most ``bucket_size`` so that every pair within ``radius`` shares one.

    If the bits are split into ``radius + 1`` bands, such a pair matches on at least one full band.
    Fingerprints in an oversized bucket already match on its mask, so the bucket can be split again
    in the same way on the remaining bits.
    """
    oversized = fingerprints.selectExpr("fingerprint", "0L AS mask")
    masks, completed = [0], []
    while masks:
        mask_map = F.create_map(
            *(
                F.lit(x)
                for mask in masks
                for x in (np.int64(mask), _extend_mask(mask, radius + 1))
            )
        )
        exploded = oversized.select(
            "fingerprint", F.explode(mask_map[F.col("mask")]).alias("mask")
        )
        exploded = exploded.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        small, oversized = split_oversized_groups(
            exploded, ["mask", "key"], bucket_size
        )
        completed.append(
            small.select("fingerprint", F.xxhash64("mask", "key").alias("bucket"))
        )
        mask_rows = (
            [] if oversized is None else oversized.select("mask").distinct().collect()
        )
        masks = [row.mask for row in mask_rows]
    return reduce(DataFrame.union, completed)


def _extend_mask(mask: int, n_bands: int) -> np.ndarray:
    """Split the unset bits into ``n_bands`` interleaved bands and return ``mask`` plus each one."""
    mask %= 2**BITS
    unset_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    extended_masks = [mask + sum(unset_bits[band::n_bands]) for band in range(n_bands)]
    return np.array(extended_masks, np.uint64).view(np.int64)
