"""Language identification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.llm.batches import map_texts, sizes_to_offsets, to_utf8
from quadrant.llm.byte_network import (
    PADDING,
    WINDOW_BYTES,
    ByteNetwork,
    split_into_windows,
    train_network,
)
from quadrant.operators.skew import broadcast_or_salt
from quadrant.sources.workspace import checkpointed

UNDETERMINED = "und"
EXCERPT_BYTES = 4 * WINDOW_BYTES


@dataclass(frozen=True)
class LanguageModel:
    """A network and the language label of each class. Both are unset without training data."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def prediction(self, text_column: str) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``; see ``identify_languages``."""
        unknown = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if self.network is None:
            return unknown
        predicted = map_texts(
            text_column, lambda: self._predict, "lang_pred string, score double"
        )
        return F.when(_has_letter(text_column), predicted).otherwise(unknown)

    def _predict(self, texts: list[bytes]) -> pa.Array:
        windows, counts = split_into_windows(texts)
        is_ascii_letter = (windows | 0x20 >= ord("a")) & (windows | 0x20 <= ord("z"))
        weights = (is_ascii_letter | (windows >= 0x80) & (windows != PADDING)).sum(
            axis=1
        )
        weighted_probs = self.network.probabilities(windows) * weights[:, None]
        totals = np.add.reduceat(weighted_probs, sizes_to_offsets(counts)[:-1])
        scores = totals.max(axis=1) / np.maximum(
            totals.sum(axis=1), np.finfo(float).tiny
        )
        languages = pa.array(self.languages).take(totals.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [languages, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_df: DataFrame,
    *,
    sample_size: int = 12_000,
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
    label_column: str = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Train on excerpts from a sample of at most ``sample_size`` rows, balanced by language.

    A hash of the id selects the rows and the offset of each ``EXCERPT_BYTES`` excerpt, so the model
    does not depend on partitioning or row order. Rows with a null label or no letters are excluded,
    and the sample is deduplicated.
    """
    df = labelled_df.select(
        F.col(label_column).cast("string").alias("label"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 1).alias("draw"),
        F.col(text_column).alias("text"),
    ).where("label IS NOT NULL")
    label_counts_df = checkpointed(df.groupBy("label").count())
    rows_per_label = sample_size / max(label_counts_df.count(), 1)
    expected_rank = F.col("draw") / 2.0**63 * F.col("count")
    n_offsets = F.greatest(F.octet_length("text") - EXCERPT_BYTES + 1, F.lit(1))
    excerpt = F.substring(
        to_utf8("text"), (F.col("draw") % n_offsets + 1).cast("int"), EXCERPT_BYTES
    )
    sample = (
        broadcast_or_salt(df, label_counts_df, ["label"], spread_by=["draw"])
        .where((expected_rank < rows_per_label) & _has_letter("text"))
        .select(expected_rank.alias("rank"), "label", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("rank", "label", "excerpt")
        .limit(sample_size)
        .toArrow()
    )
    if not sample:
        return LanguageModel()
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    windows, counts = split_into_windows(sample["excerpt"].to_pylist())
    network = train_network(
        windows, np.repeat(labels, counts), filters_per_width, steps, seed
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, predicted independently for each full text.

    Class probabilities are averaged over a text's windows, weighted by each window's letter count.
    The score is the highest average probability, with ties broken by ascending language name.

    Texts that are null, empty or contain no letters get ``und`` and a score of 0, as do all texts
    if the model had no training data. Duplicate rows are preserved, empty input gives empty output,
    and existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction = model.prediction(text_column)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the unmodified rows predicted as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all the model's languages. Texts with no letters are always dropped.
    If the model had no training data, all other rows are kept.
    """
    if model.network is None:
        return docs.where(_has_letter(text_column))
    prediction = model.prediction(text_column)
    is_allowed = prediction["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    return docs.where(is_allowed & (prediction["score"] >= min_score))


def _has_letter(text_column: str) -> Column:
    return F.col(text_column).rlike(r"\p{L}")
