"""Apply a trained cascade of decision stumps to a greyscale image (Viola and Jones, 2001)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from quadrant.functions.pixels import build_image_pyramid

WINDOW_SIZE = 24


class DecisionStump(NamedTuple):
    """Weak classifier that compares a Haar-like feature to ``threshold`` standard deviations."""

    rects: Sequence[tuple[int, int, int, int, int]]
    threshold: float
    vote_below: float
    vote_above: float


def scan_with_stumps(
    grey: np.ndarray, stages: Sequence[Sequence[DecisionStump]]
) -> np.ndarray:
    """Return ``x, y, w, h`` for each sliding window, at any scale, that passes every stage."""
    detections = [np.empty((0, 4))]
    for scale, resized in build_image_pyramid(grey, WINDOW_SIZE):
        y, x = _find_accepted_windows(resized, stages)
        size = np.full_like(x, WINDOW_SIZE)
        detections.append(np.column_stack([x, y, size, size]) * scale)
    return np.rint(np.vstack(detections)).astype(int)


def _find_accepted_windows(
    grey: np.ndarray, stages: Sequence[Sequence[DecisionStump]]
) -> tuple[np.ndarray, ...]:
    integral, integral_sq = (
        np.pad(v, (1, 0)).cumsum(axis=0).cumsum(axis=1) for v in (grey, grey**2)
    )
    stride = integral.shape[1]
    origins = (
        np.arange(integral.size)
        .reshape(integral.shape)[:-WINDOW_SIZE, :-WINDOW_SIZE]
        .ravel()
    )
    integral, integral_sq = integral.ravel(), integral_sq.ravel()

    def sum_rect(table: np.ndarray, x: int, y: int, w: int, h: int) -> np.ndarray:
        top = origins + (y * stride + x)
        bottom = origins + ((y + h) * stride + x)
        return table[bottom + w] - table[bottom] - table[top + w] + table[top]

    window = (0, 0, WINDOW_SIZE, WINDOW_SIZE)
    area = WINDOW_SIZE**2
    stds = (
        np.sqrt(
            area * sum_rect(integral_sq, *window) - sum_rect(integral, *window) ** 2
        )
        / area
    )
    for stage in stages:
        votes = np.zeros(len(origins))
        for rects, threshold, vote_below, vote_above in stage:
            feature = sum(weight * sum_rect(integral, *rect) for *rect, weight in rects)
            votes += np.where(feature < threshold * stds, vote_below, vote_above)
        origins, stds = origins[votes >= 0], stds[votes >= 0]
        if not len(origins):
            break
    return np.divmod(origins, stride)
