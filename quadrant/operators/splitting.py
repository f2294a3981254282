"""Train/test splits and cross-validation folds. Each adds ``split_name`` and ``fold``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.operators.ordering import OrderedGroups, running_sum

SEED = 1701
TRAIN_FRACTION = 0.8
NUM_FOLDS = 3

_HASH_SPACE_SIZE = 16**8


def random_split(
    df: DataFrame, seed: int = SEED, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Randomly assign each row to the train or test split, independent of its values.

    The random values depend on row order within each partition. Apply this directly to a file scan,
    where a retried task sees the same rows in the same order.
    """
    rand_df = df.withColumn("_draw", F.rand(seed) / train_fraction)
    return _with_split_columns(
        rand_df, F.col("_draw") < 1, F.col("_draw") * NUM_FOLDS
    ).drop("_draw")


def hash_split(
    df: DataFrame, key: str, seed: int = SEED, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Split by the hash of ``key``, so assignments are stable across layouts and deliveries."""
    key_hash = F.conv(F.substring(_digest(key, seed), 1, 8), 16, 10).cast("bigint")
    hashed = df.withColumn("_hash", key_hash)
    is_train = F.col("_hash") < int(train_fraction * _HASH_SPACE_SIZE)
    return _with_split_columns(hashed, is_train, F.col("_hash") % NUM_FOLDS).drop(
        "_hash"
    )


def stratified_split(
    df: DataFrame, key: str, seed: int = SEED, test_every: int = 5
) -> DataFrame:
    """Split the distinct keys in hash order, stratified by label.

    One in every ``test_every`` keys goes to the test set; the rest go to the folds round-robin.
    """
    keys_df = df.select(key, "label", F.unhex(_digest(key, seed)).alias("_digest"))
    ordered = OrderedGroups.of(
        keys_df.distinct(), ["label"], ["_digest", key], like=keys_df
    )
    numbered = ordered.scan(place=running_sum(F.lit(1))).rows()
    fold = F.expr(f"(place - place div {test_every:d} - 1) % {NUM_FOLDS}")
    return _with_split_columns(numbered, F.col("place") % test_every != 0, fold).drop(
        "_digest", "place"
    )


def train_rows(df: DataFrame) -> DataFrame:
    return df.where("split_name = 'train'")


def held_out_rows(df: DataFrame) -> DataFrame:
    return df.where("split_name = 'test'")


def _digest(key: str, seed: int) -> Column:
    return F.md5(F.concat(F.col(key).cast("string"), F.lit(f":{seed}")))


def _with_split_columns(df: DataFrame, is_train: Column, fold: Column) -> DataFrame:
    return df.withColumns(
        {
            "split_name": F.when(is_train, "train").otherwise("test"),
            "fold": F.when(is_train, fold.cast("int")),
        }
    )
