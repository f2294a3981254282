"""Skew-resistant join and grouping operators."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.session import task_count
from quadrant.sources.workspace import checkpointed

HOT_ROWS_SETTING = "spark.quadrant.hotKeyRows"
DEFAULT_HOT_ROWS = 250_000
# Use several chunks per task to balance the load when chunks hash to the same partition.
CHUNKS_PER_TASK = 8
MAX_CHUNKS = 16_384
SAMPLES_PER_CHUNK = 20

BROADCAST_ROWS = 500_000
TASKS_PER_REDUCER = 1024


class KeySample(NamedTuple):
    """Sampled keys, with the chunk size and hot-key threshold measured in sampled rows."""

    rows: DataFrame
    per_piece: int
    hot_above: float


def sample_keys(keys_df: DataFrame, force_split: bool = False) -> KeySample | None:
    """Sample ``keys_df`` to plan how to split hot keys into chunks; return None for small inputs.

    The sample size is capped at roughly ``MAX_CHUNKS * SAMPLES_PER_CHUNK`` rows.
    """
    spark = keys_df.sparkSession
    hot_key_rows = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    num_rows = keys_df.count()
    num_tasks = min(num_rows // hot_key_rows, task_count(spark))
    if num_rows < 2 or (num_tasks < 2 and not force_split):
        return None
    num_chunks = min(CHUNKS_PER_TASK * max(num_tasks, 1), MAX_CHUNKS, num_rows)
    chunk_samples = min(SAMPLES_PER_CHUNK, num_rows // num_chunks)
    fraction = chunk_samples * num_chunks / num_rows
    hot_threshold = (
        chunk_samples if force_split else max(chunk_samples, fraction * hot_key_rows)
    )
    return KeySample(keys_df.sample(fraction, seed=0), chunk_samples, hot_threshold)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per ``key``, salting hot keys.

    Supports "inner", "left", "semi" and "anti" joins. Rows with a hot key are distributed across
    tasks by the hash of ``spread_by``, and only the lookup rows for hot keys are replicated.
    Hot keys are detected by sampling, which affects performance but never the result. Pass
    ``like`` to sample a similar DataFrame that is cheaper to read.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    num_salts = _hot_key_salt_count(
        df if like is None else like, F.xxhash64(*join_keys)
    )
    if num_salts is None:
        return df.join(lookup_df, join_keys, how)
    salted = df.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def _hot_key_salt_count(df: DataFrame, key_hash: Column) -> Column | None:
    """Return the number of salts for each row's key, or None if no salting is needed.

    The count is a power of two, with roughly one salt per chunk of the key's rows.
    """
    sample = sample_keys(df.select(key_hash.alias("key")))
    if sample is None:
        return None
    hot_keys = (
        sample.rows.groupBy("key").count().where(F.col("count") > sample.hot_above)
    )
    salt_tiers: dict[int, list[int]] = {}
    for hash_value, count in hot_keys.collect():
        salt_tiers.setdefault(1 << (count // sample.per_piece).bit_length(), []).append(
            hash_value
        )
    if not salt_tiers:
        return None
    cases = [
        F.when(key_hash.isin(hashes), num_salts)
        for num_salts, hashes in salt_tiers.items()
    ]
    return F.coalesce(*cases, F.lit(1))


def broadcast_or_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Checkpoint and count ``lookup_df``; use a broadcast join if small, else ``lookup_join``."""
    lookup_df = checkpointed(lookup_df)
    if lookup_df.count() <= max_rows:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return lookup_join(df, lookup_df, keys, spread_by, how)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    max_rows: int,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys.

    The work per key is the product of both sides, so even a key with few rows can cause skew. Keys
    with more than ``max_rows`` rows in ``left`` (exact count) are salted into chunks of that size.
    """
    counts = left.groupBy(*keys).count().where(F.col("count") > max_rows)
    hot_keys = checkpointed(
        counts.select(*keys, F.ceil(F.col("count") / max_rows).alias("_salts"))
    )
    if hot_keys.isEmpty():
        return left.join(right, list(keys))
    left = broadcast_or_salt(left, hot_keys, keys, spread_by, "left")
    right = broadcast_or_salt(right, hot_keys, keys, right.columns, "left")
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_keys = [*keys, "_salt"]
    salted = left.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_salts)).drop(
        "_salts"
    )
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_salts")
    return spread(salted, *salted_keys).join(replicated, salted_keys).drop("_salt")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small, compute-heavy data across all cores; by size, Spark would use only one."""
    return df.repartition(task_count(df.sparkSession), *keys)


def merger() -> Column:
    """Return a grouping key for partially merging sketches, so no single task receives them all."""
    return F.expr(f"spark_partition_id() div {TASKS_PER_REDUCER}").alias("merger")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Checkpoint and count ``df``, adding a broadcast hint if small. For joins without hot keys."""
    df = checkpointed(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def split_oversized_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` rows and oversized groups, by exact count.

    The first DataFrame is safe to collect per group. The second is None if no group is oversized.
    """
    keys = list(keys)
    group_sizes = df.groupBy(*keys).count()
    oversized_keys = group_sizes.where(F.col("count") > max_rows).select(*keys)
    collected_keys = oversized_keys.limit(BROADCAST_ROWS + 1).toArrow()
    if not collected_keys:
        return df, None

    def join_oversized_keys(how: str) -> DataFrame:
        if len(collected_keys) <= BROADCAST_ROWS:
            return df.join(
                F.broadcast(df.sparkSession.createDataFrame(collected_keys)), keys, how
            )
        return lookup_join(df, oversized_keys, keys, spread_by=df.columns, how=how)

    return join_oversized_keys("anti"), join_oversized_keys("semi")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate wide rows by ``key``, running ``dropDuplicates`` only on keys that repeat."""
    unique, duplicates = split_oversized_groups(df, [key], 1)
    return (
        unique
        if duplicates is None
        else unique.unionByName(duplicates.dropDuplicates([key]))
    )
