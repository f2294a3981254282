"""Connected components of a graph given as an ``(a, b)`` edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.functions.sets import union_sets
from quadrant.operators.skew import lookup_join
from quadrant.sources.workspace import checkpointed

EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, max_edges: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return ``(node, component)`` for non-isolated nodes, using a member node as the component id.

    Uses randomised contraction: each node merges into its lowest-hash neighbour unless its own hash
    is lower. This shrinks even a long chain by a constant factor, so the number of iterations is
    logarithmic. Once at most ``max_edges`` edges remain, they are processed in a single task.
    """
    edges = edges.where("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    edges = checkpointed(edges.distinct())
    if edges.count() <= max_edges:
        labels = edges.repartition(1).mapInArrow(
            _label_edges, "node bigint, component bigint"
        )
        return checkpointed(labels)

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS choice",
    )
    parents = checkpointed(
        candidates.groupBy("node").agg(
            F.min_by("choice", F.xxhash64(F.lit(seed), "choice")).alias("component")
        )
    )
    contracted = relabel(relabel(edges, "a", parents), "b", parents)
    return relabel(
        parents, "component", connected_components(contracted, max_edges, seed + 1)
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with component ids, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = lookup_join(df, lookup, column, spread_by=df.columns, how="left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def _label_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.column_stack([batch["a"], batch["b"]]).ravel() for batch in batches]
    if endpoints:
        nodes, node_idx = np.unique(np.concatenate(endpoints), return_inverse=True)
        labels = union_sets(np.arange(len(nodes)), node_idx[0::2], node_idx[1::2])
        yield pa.RecordBatch.from_pydict({"node": nodes, "component": nodes[labels]})
