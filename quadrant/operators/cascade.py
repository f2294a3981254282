"""Group a cascade detector's raw windows, given as ``(image_id, x, y, w, h)`` rows, into faces.

Two windows are neighbours if each of their edges differs by at most a tenth of the sum of the
smaller width and the smaller height. A face is a sufficiently large connected component of
neighbouring windows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.functions.boxes import EDGES, corner_columns, height, width, window_box
from quadrant.functions.numbers import floor_div
from quadrant.functions.sets import union_sets
from quadrant.operators.box_grid import BoxGrid
from quadrant.operators.components import connected_components, relabel
from quadrant.operators.skew import lookup_join, split_oversized_groups
from quadrant.sources.workspace import checkpointed

MIN_NEIGHBOURS = 5
TOLERANCE_DIVISOR = 10
WINDOWS_PER_LIST = 2000

# Neighbours differ in size by a factor of at most 1.4. This fineness guarantees that all windows
# in a cell are neighbours of each other.
_GRID_INDEX = BoxGrid(
    levels=1, reach=1 / TOLERANCE_DIVISOR, fineness=TOLERANCE_DIVISOR + 3
)


def group_windows(
    windows: DataFrame,
    min_neighbours: int = MIN_NEIGHBOURS,
    max_list: int = WINDOWS_PER_LIST,
) -> DataFrame:
    """Return the mean box and ``n_windows`` for each group of more than ``min_neighbours`` windows.

    An image with up to ``max_list`` windows is grouped in one task after a single shuffle. Denser
    images are distributed across the cluster using a grid index. Both methods are exact.
    """
    boxes = windows.where("w > 0 AND h > 0").select(
        "image_id", window_box().alias("box")
    )
    regular, oversized = split_oversized_groups(boxes, ["image_id"], max_list)
    grouped = _group_in_lists(regular)
    if oversized is not None:
        grouped = grouped.unionByName(_group_on_grid(oversized))

    box, n = F.col("box"), F.count("*")
    values = {"x": box["x0"], "y": box["y0"], "w": width(box), "h": height(box)}
    means = [
        floor_div(2 * F.sum(value) + n, 2 * n).alias(name)
        for name, value in values.items()
    ]
    groups = grouped.groupBy("image_id", "group").agg(*means, n.alias("n_windows"))
    faces = groups.where(F.col("n_windows") > min_neighbours)
    return faces.select("image_id", *corner_columns(window_box()), "n_windows")


def _group_in_lists(boxes: DataFrame) -> DataFrame:
    box_lists = boxes.groupBy("image_id").agg(
        F.sort_array(F.collect_set("box")).alias("box")
    )
    labelled = box_lists.withColumn(
        "group", F.arrow_udf(_label_lists, "array<bigint>")("box")
    )
    return labelled.select("image_id", F.inline(F.arrays_zip("box", "group")))


def _label_lists(lists: pa.Array) -> pa.Array:
    """Label connected components with a sweep over lists of windows sorted by left edge.

    Each window is compared with later ones until the left-edge gap alone exceeds the tolerance.
    """
    list_idx = pc.list_parent_indices(lists).to_numpy()
    x0, y0, x1, y1 = edges = [lists.flatten().field(edge).to_numpy() for edge in EDGES]
    w, h = x1 - x0, y1 - y0
    offsets = np.searchsorted(list_idx, np.arange(len(lists) + 1))
    list_end = offsets[list_idx + 1]
    max_x0 = x0 + (w + h) // TOLERANCE_DIVISOR

    labels = np.arange(len(list_idx))
    active = np.arange(len(list_idx))
    lookahead = 0
    while len(active):
        lookahead += 1
        active = active[active + lookahead < list_end[active]]
        active = active[x0[active + lookahead] <= max_x0[active]]
        a = active[labels[active] != labels[active + lookahead]]
        b = a + lookahead
        gap = np.maximum.reduce([np.abs(edge[a] - edge[b]) for edge in edges])
        is_neighbour = gap * TOLERANCE_DIVISOR <= np.minimum(w[a], w[b]) + np.minimum(
            h[a], h[b]
        )
        labels = union_sets(labels, a[is_neighbour], b[is_neighbour])
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), labels - offsets[list_idx]
    )


def _group_on_grid(boxes: DataFrame) -> DataFrame:
    """Group windows by connected grid cells, where any neighbouring pair links two cells.

    Comparing the cells' sample windows resolves most links. Individual windows are compared only
    between nearby cells that remain in different groups, stopping at the first neighbouring pair.
    """
    members = checkpointed(_GRID_INDEX.with_cell(boxes.distinct()))
    cells = checkpointed(
        _GRID_INDEX.cells(members).withColumn("id", F.monotonically_increasing_id())
    )
    a, b = F.col("a"), F.col("b")
    pairs = _GRID_INDEX.near(
        cells, cells, (a["id"] < b["id"]) & _may_be_neighbours(a, b)
    )
    is_confirmed = _are_neighbours(a["sample"], b["sample"])
    pairs = checkpointed(
        pairs.select(a["id"].alias("a"), b["id"].alias("b"), is_confirmed.alias("sure"))
    )

    groups = cells.selectExpr("id", "id AS group")
    groups = checkpointed(
        relabel(groups, "group", connected_components(pairs.where("sure")))
    )
    members = lookup_join(
        members, cells.select("cell", "id"), "cell", spread_by=["box"]
    )
    members = checkpointed(members.drop("cell"))

    unresolved = (
        pairs.where("NOT sure")
        .join(groups.toDF("a", "group_a"), "a")
        .join(groups.toDF("b", "group_b"), "b")
        .where("group_a != group_b")
    )
    partners = members.selectExpr("id AS partner", "box AS partner_box")
    is_match = (b == F.col("partner")) & _are_neighbours(
        F.col("box"), F.col("partner_box")
    )
    links = unresolved.join(members.selectExpr("id AS a", "box"), "a").join(
        partners, is_match, "semi"
    )
    components = connected_components(links.selectExpr("group_a AS a", "group_b AS b"))
    groups = relabel(groups, "group", components)
    return lookup_join(members, groups, "id", spread_by=["box"]).drop("id")


def _are_neighbours(a: Column, b: Column) -> Column:
    return _within_tolerance([F.abs(a[edge] - b[edge]) for edge in EDGES], a, b)


def _may_be_neighbours(a: Column, b: Column) -> Column:
    """Check whether two cells' edge ranges are all within tolerance for their largest windows."""
    gaps = [
        F.least(cell["inner"][edge], cell["outer"][edge])
        - F.greatest(other["inner"][edge], other["outer"][edge])
        for cell, other in ((a, b), (b, a))
        for edge in EDGES
    ]
    return _within_tolerance(gaps, a["outer"], b["outer"])


def _within_tolerance(gaps: list[Column], a: Column, b: Column) -> Column:
    min_size = F.least(width(a), width(b)) + F.least(height(a), height(b))
    return F.greatest(*gaps) * TOLERANCE_DIVISOR <= min_size
