"""Mix sources to target weights by Poisson resampling, using only built-in DataFrame functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.functions.sql import quoted
from quadrant.operators.skew import broadcast_or_salt
from quadrant.session import task_count
from quadrant.sources.workspace import checkpointed

COPIES_PER_BLOCK = 64
BYTES_PER_PARTITION = 256 << 20
# Counts further from the mean have a probability below the 2^-53 resolution of a uniform sample.
TAIL_DEVIATIONS = 9
TAIL_MARGIN = 20


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float],
    *,
    other_weight: float = 0.0,
    epochs: float = 1.0,
    seed: int = 0,
    size: Column | None = None,
    numbered: bool = True,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Upsample or downsample documents so that each source's expected share matches its weight.

    Shares are measured by ``size`` (text length in bytes by default), and the expected output size
    is ``epochs`` times the input size. Each document's copy count is Poisson-distributed, with its
    source's sampling rate as the mean. Sampling uses a hash of ``seed``, id and text, so the result
    is deterministic across reruns, retries and input partitionings.

    The output is globally sorted by a random ``shuffle_key``, across and within partitions. If
    ``numbered``, that key and a zero-based ``copy`` index are added, overwriting any existing
    columns with those names.

    Each source missing from ``weights``, including null, gets ``other_weight``. Weights are
    normalised over the sources present; if they are all 0 or the input is empty, the output is
    empty. A size that is null or below 1 counts as 1. Duplicate rows each get the same copies, and
    a null id or text is hashed like any other value.
    """
    size = F.octet_length(text_column) if size is None else size
    rates_df = compute_sampling_rates(
        docs, weights, size, other_weight, epochs, source_column
    )
    max_rate, output_size = rates_df.agg(
        F.max("rate"), F.expr("sum(rate * size)")
    ).first()
    n_partitions = max(
        task_count(docs.sparkSession),
        math.ceil((output_size or 0) / BYTES_PER_PARTITION),
    )

    added_columns = ["copy", "shuffle_key"] if numbered else []
    input_columns = [name for name in docs.columns if name.lower() not in added_columns]
    aliases = [f"carried_{i}" for i in range(len(input_columns))]
    hashed_df = docs.select(
        F.xxhash64(source_column).alias("source_hash"),
        F.xxhash64(F.lit(seed), id_column, text_column).alias("draw"),
        *(
            F.col(quoted(name)).alias(alias)
            for name, alias in zip(input_columns, aliases)
        ),
    )
    rate = F.col("rate")
    lookup_df = rates_df.select(
        F.xxhash64("source").alias("source_hash"), rate, _total_mass(rate).alias("mass")
    )
    counts_df = broadcast_or_salt(
        hashed_df, lookup_df, ["source_hash"], spread_by=["draw"]
    ).withColumn(
        "copies",
        _count_at_cumulative_mass(
            _hash_to_uniform(F.col("draw")) * F.col("mass"), rate
        ),
    )

    block_starts = F.expr(
        f"if(copies > 0, sequence(0, copies - 1, {COPIES_PER_BLOCK}), NULL)"
    )
    blocks_df = counts_df.withColumn("first", F.explode(block_starts))
    if (max_rate or 0) > COPIES_PER_BLOCK:
        # Avoid skew from exploding a small, heavily weighted source in the few tasks that read it.
        blocks_df = blocks_df.repartition(n_partitions, "draw", "first")
    copies_df = blocks_df.withColumn(
        "copy",
        F.expr(
            f"explode(sequence(first, least(first + {COPIES_PER_BLOCK}, copies) - 1))"
        ),
    ).withColumn("shuffle_key", _hash_to_uniform(F.xxhash64("draw", "copy")))

    # The keys are uniform, so range partitioning does not need the sampling pass of a global sort.
    partition_id = F.floor(F.col("shuffle_key") * n_partitions).cast("int")
    shuffled_df = copies_df.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")
    return shuffled_df.select(*aliases, *added_columns).toDF(
        *input_columns, *added_columns
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str, float],
    size: Column,
    other_weight: float = 0.0,
    epochs: float = 1.0,
    source_column: str = "source",
) -> DataFrame:
    """Return the total ``size``, target ``share`` and sampling ``rate`` of each ``source``."""
    if not all(
        0 <= value < math.inf for value in (*weights.values(), other_weight, epochs)
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    weight_map = F.create_map(
        *(F.lit(x) for name, w in weights.items() for x in (name, float(w)))
    )
    weight = F.try_element_at(
        weight_map.cast("map<string, double>"), F.col("source").cast("string")
    )
    sources_df = checkpointed(
        docs.groupBy(F.col(source_column).alias("source"))
        .agg(F.sum(F.greatest(size, F.lit(1))).alias("size"))
        .withColumn("weight", F.coalesce(weight, F.lit(float(other_weight))))
    )
    total_size, total_weight = sources_df.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * float(total_size or 0)) / F.col("size")
    return sources_df.select("source", "size", share.alias("share"), rate.alias("rate"))


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least ``probability``."""
    return _count_at_cumulative_mass(probability * _total_mass(mean), mean)


def _hash_to_uniform(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 11) / float(1 << 53)


def _total_mass(mean: Column) -> Column:
    return -_scan_poisson_mass(F.lit(0.0), mean)["left"]


def _count_at_cumulative_mass(mass: Column, mean: Column) -> Column:
    return _scan_poisson_mass(mass, mean)["count"]


def _scan_poisson_mass(mass: Column, mean: Column) -> Column:
    """Subtract successive Poisson PMF terms from ``mass``, incrementing a count while any remains.

    Terms are scaled relative to that of the smallest count considered, avoiding underflow for any
    mean.
    """
    half_width = TAIL_DEVIATIONS * F.sqrt(mean)
    min_count = F.greatest(F.floor(mean - half_width), F.lit(0))

    def make_state(remaining: Column, term: Column, count: Column) -> Column:
        return F.struct(
            remaining.alias("left"), term.alias("step"), count.alias("count")
        )

    def subtract_term(acc: Column, count: Column) -> Column:
        remaining = acc["left"] - acc["step"]
        return make_state(
            remaining,
            acc["step"] * mean / (count + 1),
            acc["count"] + (remaining > 0).cast("int"),
        )

    counts = F.sequence(min_count, F.ceil(mean + half_width) + TAIL_MARGIN)
    return F.aggregate(counts, make_state(mass, F.lit(1.0), min_count), subtract_term)
