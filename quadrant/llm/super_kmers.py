"""Vectorised operations on sliding word windows: minimisers, super-k-mers and exact matching."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from quadrant.llm.batches import sizes_to_offsets, concat_ranges

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio.
SLOT_BITS = 23
LOW_PRIORITY_BIT = np.uint64(1 << 63)


def hash_phrases(texts: list[bytes], ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, and per-text offsets into the hashes.

    Hashes of n-grams that extend past the end of their text are not meaningful.
    """
    hashes_by_text = [
        np.fromiter(map(crc32, text.split()), np.uint64) for text in texts
    ]
    offsets = sizes_to_offsets([len(text_hashes) for text_hashes in hashes_by_text])
    word_hashes = np.concatenate([*hashes_by_text, np.zeros(ngram_size, np.uint64)])
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(ngram_size):
        hashes += word_hashes[shift : shift + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes, offsets


def hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    """Map each n-gram hash to an index in a table of ``2 ** SLOT_BITS`` flags."""
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def find_minimiser_runs(
    texts: list[bytes], window_size: int, ngram_size: int, is_common: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split windows into runs sharing a minimiser and return each run's text index and columns.

    A window's minimiser is its n-gram with the lowest hash, with n-grams flagged in
    ``is_common`` ranked last. It depends only on the words in the window.
    """
    hashes, offsets = hash_phrases(texts, ngram_size)
    ranks = (
        hashes >> np.uint64(1) | is_common[hashes_to_slots(hashes)] * LOW_PRIORITY_BIT
    )
    ngrams_per_window = window_size - ngram_size + 1
    n_windows = np.maximum(np.diff(offsets) - window_size + 1, 0)
    minimisers = _sliding_minimum(ranks, ngrams_per_window)[
        concat_ranges(offsets[:-1], n_windows)
    ]

    window_offsets = sizes_to_offsets(n_windows)
    is_boundary = np.ones(len(minimisers) + 1, bool)
    is_boundary[1:-1] = minimisers[1:] != minimisers[:-1]
    is_boundary[window_offsets] = True
    # Cap the run length, since a repeating n-gram could make one run span the whole text.
    bounds = np.flatnonzero(is_boundary)
    n_splits = (np.diff(bounds) - 1) // ngrams_per_window
    is_boundary[
        np.repeat(bounds[:-1], n_splits)
        + concat_ranges(1, n_splits) * ngrams_per_window
    ] = True

    bounds = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(window_offsets, bounds[:-1], side="right") - 1
    return text_idx, {
        "minimiser": minimisers[bounds[:-1]].view(np.int64),
        "start": (bounds[:-1] - window_offsets[text_idx]).astype(np.int32),
        "n_windows": np.diff(bounds).astype(np.int32),
    }


def find_first_occurrences(
    texts: pa.Array, doc_ids: np.ndarray, emit_per_window: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Sort the windows of ``texts`` to find those that occur in no earlier document.

    ``doc_ids`` must be in ascending order. Returns spans of such windows as text index, start
    position and window count. Texts flagged in ``emit_per_window`` produce one span per window
    instead, along with the window's words.
    """
    word_lists = pc.split_pattern(texts, " ")
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    n_windows = np.diff(offsets) - window_size + 1
    text_idx = np.repeat(np.arange(len(texts)), n_windows)
    positions = concat_ranges(0, n_windows)
    first_word = offsets[text_idx] + positions

    word_ids = words.dictionary_encode().indices.to_numpy()
    windows = sliding_window_view(word_ids, window_size)[first_word]
    window_bytes = windows.view(f"V{window_size * windows.itemsize}").ravel()
    _, first_seen, inverse = np.unique(
        window_bytes, return_index=True, return_inverse=True
    )
    is_first = doc_ids[text_idx] == doc_ids[text_idx[first_seen]][inverse]

    is_start = is_first & (
        emit_per_window[text_idx] | (positions == 0) | ~np.roll(is_first, 1)
    )
    span_sizes = np.bincount(np.cumsum(is_start)[is_first] - 1)
    n_words = emit_per_window[text_idx[is_start]] * window_size
    window_words = pa.ListArray.from_arrays(
        sizes_to_offsets(n_words).astype(np.int32),
        words.take(concat_ranges(first_word[is_start], n_words)),
    )
    return (
        text_idx[is_start],
        positions[is_start],
        span_sizes,
        pc.binary_join(window_words, b" "),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
