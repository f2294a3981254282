"""Per-image NumPy helpers. An image is a height x width x 3 array of RGB bytes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Colour = tuple[int, int, int]

# Luma weights (in thousandths) and the face detection network's training means, in RGB order.
GREY_WEIGHTS = (299, 587, 114)
CHANNEL_MEANS = (123, 177, 104)

NETWORK_INPUT_SIZE = 600
SCALE_STEP = 1.1
FRAME_WIDTH = 2


def to_grey(picture: np.ndarray) -> np.ndarray:
    return (picture @ np.array(GREY_WEIGHTS, np.int32) + 500) // 1000


def measure(picture: np.ndarray) -> dict:
    """Compute the mean grey level, total absolute grey gradient and centred channel means."""
    grey = to_grey(picture)
    edge_sum = sum(
        np.abs(np.diff(grey, axis=axis)).sum(dtype=np.int64) for axis in (0, 1)
    )
    rgb_means = (picture[..., k].mean() - mean for k, mean in enumerate(CHANNEL_MEANS))
    return dict(
        zip(("red", "green", "blue"), rgb_means),
        mean_grey=grey.mean(),
        edge_sum=edge_sum,
    )


def to_network_input(picture: np.ndarray, side: int = NETWORK_INPUT_SIZE) -> np.ndarray:
    """Build the face network's 1 x 3 x side x side float tensor: BGR minus the training means."""
    (rows, y_weights), (cols, x_weights) = (
        _bilinear_weights(size, side) for size in picture.shape[:2]
    )
    centred = picture.take(rows, axis=0).take(cols, axis=1) - np.float32(CHANNEL_MEANS)
    channels = np.ascontiguousarray(centred.transpose(2, 0, 1)[::-1])
    return (y_weights @ (channels @ x_weights.T))[None]


def _bilinear_weights(size: int, new_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the source indices and interpolation weight matrix for resizing one axis."""
    source_coords = ((np.arange(new_size) + 0.5) * size / new_size - 0.5).clip(
        0, size - 1
    )
    indices = np.union1d(np.floor(source_coords), np.ceil(source_coords))
    return indices.astype(int), np.float32(
        1 - abs(source_coords[:, None] - indices)
    ).clip(0)


def build_image_pyramid(
    grey: np.ndarray, min_size: int
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield ``(scale, image)``, downsampling by powers of ``SCALE_STEP`` down to ``min_size``."""
    scale = 1.0
    while min(grey.shape) / scale >= min_size:
        resized = _downsample_rows(_downsample_rows(grey, scale).T, scale).T
        yield scale, np.rint(resized).astype(np.int64)
        scale *= SCALE_STEP


def _downsample_rows(values: np.ndarray, scale: float) -> np.ndarray:
    weights, rows = np.modf((np.arange(int(len(values) / scale)) + 0.5) * scale - 0.5)
    upper, lower = (
        values.take(rows.astype(int) + step, axis=0, mode="clip") for step in (0, 1)
    )
    return upper + weights[:, None] * (lower - upper)


def mask_to_spans(mask: np.ndarray) -> list[tuple[int, int, int]]:
    """Run-length encode a boolean mask as one ``(y, x0, x1)`` per horizontal run of true values."""
    y, x = np.nonzero(np.diff(mask, axis=1, prepend=False, append=False))
    return list(zip(y[::2].tolist(), x[::2].tolist(), x[1::2].tolist()))


def draw_frames(picture: np.ndarray, boxes: pa.Array, colour: Colour) -> dict:
    """Draw bounding boxes given as a flat array of inclusive ``x0, y0, x1, y1`` coordinates."""
    outline_mask = np.zeros(picture.shape[:2], bool)

    def fill_rect(x0: int, y0: int, x1: int, y1: int) -> None:
        outline_mask[max(y0, 0) : max(y1 + 1, 0), max(x0, 0) : max(x1 + 1, 0)] = True

    inset = FRAME_WIDTH - 1
    for x0, y0, x1, y1 in boxes.to_numpy().reshape(-1, 4).tolist():
        fill_rect(x0, y0, x1, min(y0 + inset, y1))
        fill_rect(x0, max(y1 - inset, y0), x1, y1)
        fill_rect(x0, y0, min(x0 + inset, x1), y1)
        fill_rect(max(x1 - inset, x0), y0, x1, y1)
    annotated = picture.copy()
    annotated[outline_mask] = colour
    return {"pixels": annotated.tobytes(), "n_painted": np.count_nonzero(outline_mask)}


def tint_spans(picture: np.ndarray, tints: pa.StructArray, opacity: float) -> dict:
    """Alpha-blend each tint's ``colour`` (0xRRGGBB) over its ``spans``. Spans must not overlap."""
    height, width, _ = picture.shape
    blended = picture.reshape(-1, 3).copy()
    spans = tints.field("spans")
    y, x0, x1 = (field.to_numpy() for field in spans.flatten().flatten())
    lengths = np.where(
        (y >= 0) & (y < height), x1.clip(0, width) - x0.clip(0, width), 0
    )
    starts = y.clip(0, height) * width + x0.clip(0, width)
    indices = np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )
    colour = np.repeat(tints.field("colour").to_numpy(), spans.value_lengths())
    overlay = np.repeat(
        (colour[:, None] >> (16, 8, 0) & 255) * opacity, lengths, axis=0
    )
    blended[indices] = np.rint(blended.take(indices, axis=0) * (1 - opacity) + overlay)
    return {"pixels": blended.tobytes()}
