"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the input columns, including extra ones. Empty input produces empty output.

``spark-submit corpus_pipeline.py TABLES OUTPUT`` writes the final sequences as Parquet.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.llm.corpus import read_corpus
from quadrant.llm.language import filter_by_language, train_language_model
from quadrant.llm.mixing import mix_sources
from quadrant.llm.packing import assemble_sequences, pack_pieces
from quadrant.llm.queries import (
    OTHER_SOURCE_WEIGHT,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    SIMHASH_RADIUS,
    SOURCE_WEIGHTS,
    document_pieces,
)
from quadrant.llm.secret_scan import redact_secrets
from quadrant.llm.simhash import drop_near_duplicates
from quadrant.session import build_session
from quadrant.sources.workspace import stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on labelled documents and drop texts clearly in no known language.

    Also drops texts that are null, empty or contain no letters. A null ``lang`` is allowed.
    """
    return filter_by_language(docs, train_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping one row with the lowest id even if it is repeated."""
    return drop_near_duplicates(docs, SIMHASH_RADIUS, SHINGLE_WORDS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``; null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight, treating null as its own source. Upsampled rows keep their id."""
    return mix_sources(
        docs, SOURCE_WEIGHTS, other_weight=OTHER_SOURCE_WEIGHT, numbered=False
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including upsampled copies, into training sequences.

    Each chunk includes its token ``ids`` because the redacted texts are discarded when the
    application exits. A null or empty text yields one chunk with only the end-of-document token.
    """
    packed_df = pack_pieces(document_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, storing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("tables", help="a folder with documents.parquet")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
