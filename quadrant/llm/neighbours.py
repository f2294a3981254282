"""Approximate nearest neighbour search using a permutation index.

Nearby vectors rank a set of pivots by distance in a similar order. Each vector is therefore encoded
as an ordered list of its nearest pivots and added to those pivots' posting lists (Amato and Savino,
2008). The index is sharded by id, so duplicate vectors are distributed across all shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrant.llm.batches import sizes_to_offsets
from quadrant.operators.skew import spread
from quadrant.sources.workspace import stored

ROWS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 16_384
ROWS_PER_MATMUL = 1024
# Footrule differences below this fraction of the range do not reliably show which row is nearer.
FOOTRULE_RESOLUTION = 0.05


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots and a materialised table of indexed vectors with their ids and permutations."""

    pivots: np.ndarray
    prefix_length: int
    entries: DataFrame


def build_index(
    vectors: DataFrame,
    *,
    n_pivots: int = 512,
    prefix_length: int = 96,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> PermutationIndex:
    """Index every valid row by its ``prefix_length`` nearest pivots.

    The pivots are a hash-based sample of at most ``n_pivots`` distinct vectors. A row is valid if
    its id is not null and its vector is finite, non-zero and has the most common dimension (the
    smallest, in a tie). Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors, id_column, vector_column)
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    dimension = most_common["length"] if most_common else 0

    hash_col = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "vector"), 1)
    eligible = valid_df.where(F.size("vector") == dimension)
    min_hashes = (
        eligible.select(hash_col.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(n_pivots)
    )
    threshold = min_hashes.agg(F.max("draw")).first()[0] or 0
    sample = (
        eligible.where(hash_col <= threshold)
        .select("vector")
        .distinct()
        .orderBy("vector")
    )
    pivots = _to_matrix(
        sample.limit(n_pivots).toArrow()["vector"].combine_chunks(), dimension
    )

    prefix_length = min(prefix_length, len(pivots))
    entries = stored(_with_permutations(valid_df, pivots, prefix_length))
    return PermutationIndex(pivots, prefix_length, entries)


def nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    exclude_own_id: bool = True,
    initial_batch_size: int = 200,
    rows_per_shard: int = ROWS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

    Every query block is cogrouped with every shard. Within a shard, a query uses its pivots'
    posting lists to rank rows by footrule distance, then reranks them in that order by exact
    Euclidean distance (``score``). There is no fixed candidate limit: the count starts at
    ``initial_batch_size`` and doubles until a batch leaves the top ``k`` unchanged.

    Ties are broken by the smaller id. If there are fewer than ``k`` rows, all are returned. Invalid
    queries (see ``build_index``) and an empty index produce no rows. Duplicate ids are resolved by
    keeping the row with the lowest vector hash.
    """
    pivots = index.pivots
    prefix_length = index.prefix_length
    valid_df = _filter_valid_vectors(queries, id_column, vector_column)
    query_df = stored(_with_permutations(valid_df, pivots, prefix_length))
    n_shards = max(1, math.ceil(index.entries.count() / rows_per_shard))
    n_blocks = max(1, math.ceil(query_df.count() / queries_per_block))
    n_pivots, dimension = pivots.shape

    def search_shard(entries: pa.Table, block: pa.Table) -> pa.Table:
        results = {"query_id": [], "vec_id": [], "score": []}
        if entries and block:
            shard = _Shard(
                *_unpack_vectors(entries, dimension, prefix_length), n_pivots
            )
            for query_id, vector, permutation in zip(
                *_unpack_vectors(block, dimension, prefix_length)
            ):
                candidates = np.flatnonzero(
                    (shard.ids != query_id) | (not exclude_own_id)
                )
                batches = shard.waves(
                    candidates, permutation, max(initial_batch_size, k)
                )
                rows, distances = shard.rerank(batches, vector, k)
                results["query_id"] += [query_id] * len(rows)
                results["vec_id"] += shard.ids[rows].tolist()
                results["score"] += distances.tolist()
        types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table(results, pa.schema(types))

    keys = ("shard", "block")
    entries = index.entries.withColumn("shard", _hash_bucket(n_shards)).withColumn(
        "block", _explode_buckets(n_blocks)
    )
    query_df = query_df.withColumn("block", _hash_bucket(n_blocks)).withColumn(
        "shard", _explode_buckets(n_shards)
    )
    cogrouped = (
        spread(entries, *keys)
        .groupBy(*keys)
        .cogroup(spread(query_df, *keys).groupBy(*keys))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


class _Shard:
    """Vectors sorted by id, with a posting list of rows and position weights for each pivot."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        permutations: np.ndarray,
        n_pivots: int,
    ):
        self.ids, self.vectors = ids, vectors
        self.prefix_length = permutations.shape[1]
        self.max_footrule = self.prefix_length * (self.prefix_length + 1)
        # Use the narrowest dtype, since NumPy radix-sorts integers of up to 16 bits.
        self.footrule_type = np.min_scalar_type(self.max_footrule)
        pivot_ids = permutations.ravel().astype(np.min_scalar_type(n_pivots))
        rows, positions = np.divmod(
            np.argsort(pivot_ids, kind="stable"), self.prefix_length
        )
        weights = (2 * (self.prefix_length - positions)).astype(self.footrule_type)
        boundaries = sizes_to_offsets(np.bincount(pivot_ids, minlength=n_pivots))[1:-1]
        self.files = list(
            zip(np.split(rows, boundaries), np.split(weights, boundaries))
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Compute each row's Spearman footrule, ranking missing pivots just after the prefix.

        The distance starts at its maximum, that of two disjoint prefixes. Each shared pivot reduces
        it by twice the number of positions from its later occurrence to the end of the prefix.
        """
        footrule = np.full(len(self.ids), self.max_footrule, self.footrule_type)
        for position, pivot in enumerate(permutation.tolist()):
            rows, weights = self.files[pivot]
            np.subtract.at(
                footrule, rows, np.minimum(weights, 2 * (self.prefix_length - position))
            )
        return footrule

    def waves(
        self, candidates: np.ndarray, permutation: np.ndarray, initial_batch_size: int
    ) -> Iterator[np.ndarray]:
        """Yield candidates in footrule order, in doubling batches extended to include near ties."""
        footrule = self.footrule(permutation)[candidates]
        order = np.argsort(footrule, kind="stable")
        candidates = candidates[order]
        footrule = footrule[order]
        start = 0
        resolution = FOOTRULE_RESOLUTION * self.max_footrule
        while start < len(candidates):
            cluster_end = np.searchsorted(footrule, footrule[start] + resolution)
            end = max(initial_batch_size, 2 * start, cluster_end)
            yield candidates[start:end]
            start = end

    def rerank(
        self, batches: Iterator[np.ndarray], vector: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and distances, stopping when a batch does not improve them."""
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        for batch in batches:
            n_previous = len(rows)
            rows = np.append(rows, batch)
            distances = np.append(distances, self.distances(batch, vector))
            kth = min(k, len(rows)) - 1
            shortlist = np.flatnonzero(distances <= np.partition(distances, kth)[kth])
            top_k = shortlist[np.lexsort((rows[shortlist], distances[shortlist]))[:k]]
            rows, distances = rows[top_k], distances[top_k]
            if (top_k < n_previous).all():
                break
        return rows, distances

    def distances(self, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Compute exact Euclidean distances in chunks that fit in the CPU cache."""
        squared_distances = np.empty(len(rows))
        for start in range(0, len(rows), ROWS_PER_MATMUL):
            chunk = slice(start, start + ROWS_PER_MATMUL)
            deltas = self.vectors.take(rows[chunk], axis=0)
            deltas -= vector
            np.einsum("ij,ij->i", deltas, deltas, out=squared_distances[chunk])
        return np.sqrt(squared_distances)


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        F.col(id_column).cast("bigint").alias("vec_id"),
        F.col(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return df.where(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _with_permutations(
    df: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    dimension = pivots.shape[1]
    half_squared_norms = (pivots**2).sum(axis=1) / 2

    def rank_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_MATMUL):
                vectors = _to_matrix(batch.slice(start, ROWS_PER_MATMUL), dimension)
                nearest = np.argsort(half_squared_norms - vectors @ pivots.T)[
                    :, :prefix_length
                ]
                offsets = np.arange(len(vectors) + 1, dtype=np.int32) * prefix_length
                yield pa.ListArray.from_arrays(
                    offsets, nearest.astype(np.int32).ravel()
                )

    permutation = F.arrow_udf(rank_pivots, "array<int>")("vector")
    new_columns = {"vector_hash": F.xxhash64("vector"), "permutation": permutation}
    return df.where(F.size("vector") == dimension).withColumns(new_columns)


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _to_matrix(
    list_array: pa.Array, width: int, dtype: type = np.float64
) -> np.ndarray:
    return list_array.flatten().to_numpy().astype(dtype).reshape(len(list_array), width)


def _unpack_vectors(
    table: pa.Table, dimension: int, prefix_length: int
) -> tuple[np.ndarray, ...]:
    """Return ids, vectors and permutations, sorted and deduplicated by id."""
    ids = table["vec_id"].to_numpy()
    vectors = _to_matrix(table["vector"].combine_chunks(), dimension)
    permutations = _to_matrix(
        table["permutation"].combine_chunks(), prefix_length, np.int32
    )
    order = np.lexsort((table["vector_hash"].to_numpy(), ids))
    unique_indices = order[np.unique(ids[order], return_index=True)[1]]
    return ids[unique_indices], vectors[unique_indices], permutations[unique_indices]
