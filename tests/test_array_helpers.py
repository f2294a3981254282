"""Test the vectorized NumPy helpers against per-list reference implementations."""

import itertools

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrant.functions.spans import _count_intersection_pixels, _visible_parts

SPAN_TYPE = pa.struct([(name, pa.int32()) for name in ("y", "x0", "x1")])

spans = st.tuples(st.integers(-2, 1), st.integers(-9, 9), st.integers(-9, 9))
masks = st.lists(
    spans | st.sampled_from([None, (None, 0, 3), (0, 0, None)]), max_size=6
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def pixels(mask: list) -> set[tuple[int, int]]:
    non_null_spans = [span for span in mask if span and None not in span]
    return {(y, x) for y, x0, x1 in non_null_spans for x in range(x0, x1)}


def maximal_spans(covered: set[tuple[int, int]]) -> list[dict]:
    starts = sorted((y, x) for y, x in covered if (y, x - 1) not in covered)
    ends = sorted((y, x + 1) for y, x in covered if (y, x + 1) not in covered)
    return [{"y": y, "x0": x0, "x1": x1} for (y, x0), (_, x1) in zip(starts, ends)]


@deterministic_settings
@given(st.lists(st.lists(masks, max_size=5), max_size=3))
def test_visible_parts_exclude_pixels_occluded_by_higher_masks(stacks):
    actual = _visible_parts(pa.array(stacks, pa.list_(pa.list_(SPAN_TYPE)))).to_pylist()
    for stack, parts in zip(stacks, actual, strict=True):
        for index, (mask, part) in enumerate(zip(stack, parts, strict=True)):
            visible = pixels(mask) - pixels(list(itertools.chain(*stack[index + 1 :])))
            assert part == {"spans": maximal_spans(visible), "n_pixels": len(visible)}


@deterministic_settings
@given(
    st.lists(
        st.tuples(*[masks.map(lambda mask: pixels(mask) or {(0, 0)})] * 2), min_size=1
    )
)
def test_intersection_pixel_count_matches_set_intersection(pairs):
    a, b = (
        pa.array(map(maximal_spans, side), pa.list_(SPAN_TYPE)) for side in zip(*pairs)
    )
    assert _count_intersection_pixels(a, b).to_pylist() == [
        len(left & right) for left, right in pairs
    ]
