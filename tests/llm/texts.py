"""Small synthetic corpora covering edge cases for text operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.sources.tables import create_local_dataframe

Document = tuple[int | None, str | None]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu ser tav wy zo"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "Two words",
    "It's   they'll,we'd.\n\n  'tis\u00a0 \u2003x é. Ünï  çödé,\tnul\x00byte 12,5.",
    "日本語のテキスト 😀 emoji\u0085 \u3000 end ",
    "one<|endoftext|>two <|endoftext|> <|endoftext|><|endoftext",
    "x" * 5000,
    "again " * 700,
    generate_text(1, 200_000),
]
EDGE_CASE_DOCUMENTS: list[Document] = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, generate_text(2, 80))] * 2,
    (-7, generate_text(3, 80)),
    (None, generate_text(3, 80)),
]


def documents(
    spark: SparkSession, rows: list[Document], *extra_columns: str
) -> DataFrame:
    """Create a documents DataFrame, with optional extra columns to test for name collisions."""
    df = create_local_dataframe(spark, rows, "doc_id bigint, text string")
    return (
        df.withColumns({name: F.lit("extra") for name in extra_columns})
        if extra_columns
        else df
    )
