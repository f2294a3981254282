"""Bit-sliced Hamming radius search over 64-bit fingerprints, 64 comparisons at a time."""

from collections.abc import Iterator

import numpy as np

from quadrant.llm.batches import concat_ranges

BITS = LANES = 64
ALL_LANES = np.uint64(2**64 - 1)
PROBES_PER_PASS = 1024
PLANES_PER_CHECK = 8


def find_hamming_pairs(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays of pairs ``i < j < bucket_ends[i]`` within Hamming distance ``radius``.

    Fingerprints are bit-sliced: each word holds one bit plane of a block of 64 fingerprints. Each
    fingerprint probes the blocks that contain the rest of its bucket.
    """
    fingerprints = fingerprints.view(np.uint64)
    planes = _to_bit_planes(fingerprints)
    probe_indices = np.flatnonzero(np.arange(1, len(fingerprints) + 1) < bucket_ends)
    for start in range(0, len(probe_indices), PROBES_PER_PASS):
        probes = probe_indices[start : start + PROBES_PER_PASS]
        first_blocks = (probes + 1) // LANES
        n_blocks = (bucket_ends[probes] - 1) // LANES - first_blocks + 1
        probe = np.repeat(probes, n_blocks)
        block = concat_ranges(first_blocks, n_blocks)
        first_lane = block * LANES
        masks = _lane_mask_from(probe + 1 - first_lane) & ~_lane_mask_from(
            bucket_ends[probe] - first_lane
        )
        pair, masks = _lanes_within_radius(
            radius, planes, fingerprints[probe], block, masks
        )
        row, lane = np.nonzero(_unpack_bits(masks))
        yield probe[pair[row]], first_lane[pair[row]] + lane


def _lanes_within_radius(
    radius: int,
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of (probe, block) pairs with a match within ``radius``.

    Only lanes set in ``masks`` are considered. Each lane's distance is a bit-sliced counter with
    one word per binary digit, initialised to overflow at ``radius + 1``. A carry-save adder
    consumes two planes at a time, and a pair is pruned once all its lanes have overflowed.
    """
    n_digits = max(radius.bit_length(), 1)
    initial_count = 2**n_digits - 1 - radius
    counters = np.zeros((n_digits, len(probes)), np.uint64)
    counters[[digit for digit in range(n_digits) if initial_count >> digit & 1]] = (
        ALL_LANES
    )
    pairs = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        a, b = (
            planes[i, blocks] ^ (probes >> i & 1) * ALL_LANES for i in (bit, bit + 1)
        )
        partial_sum = a ^ b
        carry = a & b | counters[0] & partial_sum
        counters[0] ^= partial_sum
        for digit in counters[1:]:
            digit ^= carry
            carry &= ~digit
        masks = masks & ~carry
        if (bit + 2) % PLANES_PER_CHECK == 0:
            active = np.flatnonzero(masks)
            pairs, probes, blocks, masks = (
                pairs[active],
                probes[active],
                blocks[active],
                masks[active],
            )
            counters = counters.take(active, axis=1)
            if not len(active):
                break
    return pairs, masks


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so bit ``j`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 * k + j``."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    """Return masks with all lanes at or after ``start`` set. ``start`` may be outside the block."""
    return (ALL_LANES << np.clip(start, 0, LANES - 1).astype(np.uint64)) * (
        start < LANES
    )
