"""Locality-sensitive digests of full texts, based on the quartiles of their byte-triplet counts.

The design follows TLSH (Oliver, Cheng and Chen, 2013), but uses different hash functions and twice
as many buckets, so the digests are not compatible with those of other tools.
"""

from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrant.llm.batches import map_texts

BUCKETS = 256
HEADER_BYTES = 4
DIGEST_BYTES = HEADER_BYTES + BUCKETS // 4
BLOCK_BYTES = 4096
LENGTH_STEP = 1.2
RATIO_LEVELS = 15

# Each mask selects a window's first byte and two of the next four, and has an odd hash multiplier.
TRIPLET_MASKS = np.array(
    [[0xFF | 0xFF << 8 * a | 0xFF << 8 * b] for a, b in combinations(range(1, 5), 2)],
    np.uint64,
)
MULTIPLIERS = np.array(
    [[pow(0x9E3779B97F4A7C15, n, 2**64)] for n in range(2, 8)], np.uint64
)
CODE_SHIFTS = np.array([6, 4, 2, 0], np.uint8)

# Distance penalties: per bucket (indexed by quartile difference) and per step of the length code.
QUARTILE_COSTS = np.array([0, 1, 2, 6], np.uint8)
LENGTH_COST = 6
MAX_DISTANCE = 2 * BUCKETS


def digest(text: Column | str) -> Column:
    """Compute a locality-sensitive digest of ``2 * DIGEST_BYTES`` hexadecimal digits.

    Six triplets from each five-byte window are hashed into buckets. The digest contains a checksum,
    the log-scaled length, the quartile ratios of the bucket counts, and a two-bit quartile code per
    bucket. Texts of any length are supported, and null is treated as the empty string. The digest
    depends only on the text, so equal texts get equal digests regardless of the other rows.
    """
    return map_texts(text, lambda: _digest_texts, "string")


def digest_distance(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two digests, from 0 (equal) to ``MAX_DISTANCE``.

    The result is null if either input is null or not a valid digest.
    """
    return F.arrow_udf(_compute_distances, "int")(left, right)


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Convert ``digest_distance`` to a similarity from 0 to 1, where equal digests score 1."""
    return 1 - digest_distance(left, right) / MAX_DISTANCE


def _count_triplets(text: bytes) -> np.ndarray:
    windows = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), BLOCK_BYTES):
        hashes = windows[start : start + BLOCK_BYTES].copy() & TRIPLET_MASKS
        hashes *= MULTIPLIERS
        hashes >>= np.uint64(56)
        counts += np.bincount(hashes.ravel().view(np.int64), minlength=BUCKETS)
    return counts


def _digest_texts(texts: list[bytes]) -> pa.Array:
    counts = np.stack([_count_triplets(text) for text in texts])
    quartiles = np.sort(counts)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = sum(counts > quartile[:, None] for quartile in quartiles.T)
    body = (codes.reshape(len(texts), -1, 4) << CODE_SHIFTS).sum(axis=2)
    checksums = [crc32(text) & 0xFF for text in texts]
    length_codes = np.log1p([len(text) for text in texts]) // np.log(LENGTH_STEP)
    ratios = RATIO_LEVELS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    digests = np.column_stack([checksums, length_codes, ratios, body]).astype(np.uint8)
    return pa.array([row.tobytes().hex() for row in digests], pa.string())


def _compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    (left_valid, left_fields), (right_valid, right_fields) = _unpack_digests(
        left
    ), _unpack_digests(right)
    abs_diff = np.abs(left_fields - right_fields)
    total = (
        (abs_diff[:, 0] > 0)
        + LENGTH_COST * abs_diff[:, 1]
        + abs_diff[:, 2:HEADER_BYTES].sum(axis=1)
        + QUARTILE_COSTS[abs_diff[:, HEADER_BYTES:]].sum(axis=1, dtype=np.int64)
    )
    return pa.array(
        np.minimum(total, MAX_DISTANCE), pa.int32(), mask=~(left_valid & right_valid)
    )


def _unpack_digests(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and, for each digest, its header fields followed by bucket codes."""
    n_digits = 2 * DIGEST_BYTES
    valid = pc.match_substring_regex(digests, f"^[0-9a-f]{{{n_digits}}}$").fill_null(
        False
    )
    hex_string = "".join(pc.if_else(valid, digests, "0" * n_digits).to_pylist())
    data = np.frombuffer(bytes.fromhex(hex_string), np.uint8).reshape(-1, DIGEST_BYTES)
    codes = (data[:, HEADER_BYTES:, None] >> CODE_SHIFTS & 3).reshape(-1, BUCKETS)
    fields = np.column_stack([data[:, :HEADER_BYTES], codes]).astype(np.int16)
    return valid.to_numpy(zero_copy_only=False), fields
