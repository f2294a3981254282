"""A spatial index that finds similar boxes in a dense image without comparing all pairs.

Boxes are bucketed into levels by size (width plus height), then into cells by their four edges.
Cell size scales with box size, so each cell has a bounded number of nearby cells regardless of
box density.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.functions.boxes import EDGES, make_box, height, width
from quadrant.operators.skew import spread

LEVEL_RATIO = 1.5


@dataclass(frozen=True)
class BoxGrid:
    """A multi-level grid index for a given similarity criterion.

    Similar boxes are at most ``levels`` levels apart, and their centres differ by at most ``reach``
    times the smaller size. Within a cell, box edges differ by at most size / ``fineness``.
    """

    levels: int
    reach: float
    fineness: int

    def with_cell(self, boxes: DataFrame) -> DataFrame:
        """Add ``cell`` to rows of ``image_id`` and a ``box`` with positive width and height."""
        box = F.col("box")
        level = F.floor(F.log(LEVEL_RATIO, width(box) + height(box)))
        cell_size = F.floor(F.pow(LEVEL_RATIO, "level") / self.fineness) + 1
        cell = F.struct(
            "image_id", "level", *(F.floor(box[e] / cell_size).alias(e) for e in EDGES)
        )
        return boxes.withColumn("level", level).withColumn("cell", cell).drop("level")

    @staticmethod
    def cells(boxes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute each cell's ``sample`` box, ``inner`` intersection and ``outer`` bounding box."""
        return boxes.groupBy("cell", *by).agg(
            F.min("box").alias("sample"),
            make_box("max(box.x0)", "max(box.y0)", "min(box.x1)", "min(box.y1)").alias(
                "inner"
            ),
            make_box("min(box.x0)", "min(box.y0)", "max(box.x1)", "max(box.y1)").alias(
                "outer"
            ),
        )

    def near(
        self, left_cells: DataFrame, right_cells: DataFrame, condition: Column
    ) -> DataFrame:
        """Return cell pairs ``(a, b)`` that may contain similar boxes and satisfy ``condition``."""
        level = F.col("level")
        margin = (1 + LEVEL_RATIO**self.levels) / self.fineness
        search_radius = (
            F.pow(LEVEL_RATIO, level) * (LEVEL_RATIO * self.reach + margin) + 1
        )

        def get_tile(side: str, axis: str, shift: float = 0.0) -> Column:
            centre = F.expr(f"({side}.sample.{axis}0 + {side}.sample.{axis}1) / 2")
            return F.floor(centre / (2 * search_radius) + shift)

        def nest_as(df: DataFrame, side: str) -> DataFrame:
            row_struct = F.struct("*").alias(side)
            return spread(df, "cell").select(row_struct, "cell.image_id", "cell.level")

        def explode_nearby_tiles(axis: str) -> Column:
            return F.explode(
                F.sequence(get_tile("a", axis, -0.5), get_tile("a", axis, 0.5))
            )

        indexed = nest_as(right_cells, "b").withColumns(
            {f"tile_{axis}": get_tile("b", axis) for axis in "xy"}
        )
        probes = (
            nest_as(left_cells, "a")
            .withColumn(
                "level", F.explode(F.sequence(level - self.levels, level + self.levels))
            )
            .withColumn("tile_x", explode_nearby_tiles("x"))
            .withColumn("tile_y", explode_nearby_tiles("y"))
        )
        pairs = probes.join(indexed, ["image_id", "level", "tile_x", "tile_y"])
        return pairs.where(condition).select("a", "b")
