import tracemalloc

import pyarrow as pa

from quadrant.functions.spans import (
    SPANS_PER_BATCH,
    _visible_parts_batched,
    _visible_parts,
)

SPAN_STACKS_TYPE = pa.list_(
    pa.list_(pa.struct(dict.fromkeys(("y", "x0", "x1"), pa.int32())))
)


def test_peak_memory_does_not_grow_with_image_count():
    stack = [
        [(y, offset, offset + 9) for y in range(SPANS_PER_BATCH // 100)]
        for offset in (0, 4)
    ]
    sample_stacks = pa.array(
        [stack, [[], None, [(None, 0, 1), (0, 2, 3)]]] * 100, SPAN_STACKS_TYPE
    )

    def measure_peak_memory(stacks: pa.Array) -> int:
        tracemalloc.start()
        try:
            assert sum(map(len, _visible_parts_batched([stacks]))) == len(stacks)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert pa.concat_arrays(
        list(_visible_parts_batched([sample_stacks]))
    ) == _visible_parts(sample_stacks)
    assert measure_peak_memory(
        pa.concat_arrays([sample_stacks] * 10)
    ) < 1.5 * measure_peak_memory(sample_stacks)
