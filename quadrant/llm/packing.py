"""Best-fit bin packing of token pieces into sequences, with lower bounds to verify optimality."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.llm.batches import sizes_to_offsets
from quadrant.operators.skew import spread
from quadrant.sources.workspace import stored

PIECES_PER_PARTITION = 50_000
STAIRCASE_STEPS = 20
PLACEMENT_SCHEMA = "item bigint, length bigint, sequence_id bigint, offset bigint, bound_gap int, loose boolean"


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    max_exchanges: int = 3,
) -> DataFrame:
    """Pack rows by ``length`` into sequences of size ``capacity``, aiming for the fewest sequences.

    Pieces are hash-partitioned and each partition is packed with best-fit decreasing. A partition
    whose sequence count equals its lower bound is optimal and final. The others keep their full
    sequences and reshuffle the rest for repacking; a new packing is used only if it is no worse.

    Adds ``sequence_id``, the ``offset`` in that sequence (pieces are contiguous), and
    ``bound_gap``, the number of sequences by which the row's last partition exceeded its lower
    bound. Existing columns with these names are replaced. Only lengths are reshuffled between
    rounds; all other columns are shuffled once.

    Duplicate rows are packed separately, and equal lengths are packed in input order. Rows whose
    length is null or outside 1 to ``capacity`` are kept, with nulls in the new columns. Empty input
    produces empty output.
    """
    item_id = F.monotonically_increasing_id().alias("item")
    length = F.col("length").cast("bigint").alias("length")
    items = stored(pieces.select(item_id, length, F.struct("*").alias("row")))
    singletons = items.selectExpr(
        "item",
        "length",
        "item AS sequence_id",
        "0L AS offset",
        "0 AS bound_gap",
        "false AS loose",
    )
    completed = [singletons.where(F.col("length") == capacity)]
    pending = singletons.where(F.col("length").between(1, capacity - 1))
    for iteration in range(max_exchanges + 1):
        n_partitions = math.ceil(pending.count() / pieces_per_partition)
        if n_partitions:
            packed = stored(
                _repartition_and_pack(pending, capacity, n_partitions, iteration)
            )
            completed.append(packed.where("NOT loose"))
            pending = packed.where("loose")
        if n_partitions <= 1:
            break

    new_columns = ("sequence_id", "offset", "bound_gap")
    placements = reduce(DataFrame.unionByName, completed, pending).select(
        "item", *new_columns
    )
    input_columns = [
        F.col("row")[name].alias(name) for name in pieces.drop(*new_columns).columns
    ]
    return items.join(placements, "item", "left").select(*input_columns, *new_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed token pieces into one row per training sequence.

    ``ids`` holds the concatenated token ids; ``doc_ids`` and ``offsets`` hold each piece's source
    document and start position.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in and return the bins and offsets.

    A bin's id is the index of its first item.
    """
    bins_by_space: dict[int, list[int]] = {}
    space_mask = 0  # Bit r is set while some bin has exactly r units of free space.
    bins, offsets = [], []
    for index, length in enumerate(lengths):
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, index
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_space.setdefault(free_space - length, []).append(bin_id)
        space_mask |= 1 << (free_space - length)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual feasible function maps lengths so that items that fit in one bin still do, so the mapped
    total bounds the bin count. This composes the two families of Fekete and Schepers (2001):
    lengths below a threshold map to zero, their complements map to a full bin, and the rest are
    either unchanged or rounded down by a step function.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    low = np.arange(capacity // 2 + 1)
    high = capacity + 1 - low
    n_large_items = len(lengths) - sizes_to_offsets(counts)[high]

    def get_bound(mapped_sizes: np.ndarray) -> int:
        totals = sizes_to_offsets(counts * mapped_sizes)
        return int(
            (
                n_large_items - (totals[low] - totals[high]) // mapped_sizes[capacity]
            ).max()
        )

    def round_down(steps: int) -> np.ndarray:
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        return np.where(remainder == 0, sizes * steps, quotient * capacity)

    return max(
        get_bound(sizes),
        *(get_bound(round_down(k)) for k in range(1, STAIRCASE_STEPS + 1)),
    )


def _repartition_and_pack(
    df: DataFrame, capacity: int, n_partitions: int, seed: int
) -> DataFrame:
    """Repartition by sequence, so each partition starts from a valid packing, then repack."""

    def repack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        items, lengths, sequence_ids, offsets = (
            group[name].to_numpy()
            for name in ("item", "length", "sequence_id", "offset")
        )
        new_bins, new_offsets = pack_best_fit(lengths.tolist(), capacity)
        if (new_offsets == 0).sum() <= (offsets == 0).sum():
            sequence_ids = items[new_bins]
            offsets = new_offsets
        unique_ids, sequence_indices = np.unique(sequence_ids, return_inverse=True)
        gap = len(unique_ids) - bin_count_lower_bound(lengths, capacity)
        has_free_space = np.bincount(sequence_indices, lengths) < capacity
        return pa.table(
            {
                "item": items,
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": offsets,
                "bound_gap": np.full(len(items), gap, np.int32),
                "loose": has_free_space[sequence_indices] & (gap > 0),
            }
        )

    partition = F.pmod(F.xxhash64(F.lit(seed), "sequence_id"), F.lit(n_partitions))
    shuffled = spread(
        df.drop("bound_gap", "loose").withColumn("partition", partition), "partition"
    )
    return shuffled.groupBy("partition").applyInArrow(repack, PLACEMENT_SCHEMA)
