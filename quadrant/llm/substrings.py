"""Exact substring deduplication across documents using super-k-mer partitioning.

Identical word windows have the same minimiser. Consecutive windows that share a minimiser form a
run, or super-k-mer, which is shuffled to that minimiser's bucket as a single string. Windows are
then sorted and compared exactly. Hashes only affect partitioning, never which windows are removed.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrant.llm.batches import (
    BatchKernel,
    map_documents,
    map_text_batches,
    to_utf8,
    rebatch_by_key,
)
from quadrant.llm.corpus import ROW_KEY_COLUMNS, row_key
from quadrant.llm.super_kmers import (
    SLOT_BITS,
    find_first_occurrences,
    find_minimiser_runs,
    hash_phrases,
    hashes_to_slots,
)
from quadrant.operators.skew import broadcast_or_salt, spread
from quadrant.sources.workspace import stored

RUNS_PER_BUCKET = 2000
SAMPLED_DOCUMENTS = 1000
COMMON_PHRASE_MIN_DOCS = 4
DEDUP_CACHE_BYTES = 32 << 20

KEY_SCHEMA = "row_id bigint, text_hash bigint"
RUN_SCHEMA = f"{KEY_SCHEMA}, minimiser bigint, start int, n_windows int"
PACKED_SCHEMA = (
    f"{KEY_SCHEMA}, bucket bigint, divided boolean, start int, packed binary"
)
ORIGINAL_SCHEMA = f"{KEY_SCHEMA}, start int, n_windows int, words binary"
RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    *,
    minimiser_words: int = 8,
    runs_per_bucket: int = RUNS_PER_BUCKET,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all words covered by a window that also occurs in a document with a smaller id.

    Text is split on ASCII whitespace, and windows are matched against the original input. Returns
    one ``RESULT_SCHEMA`` row per input row, with the remaining ``text`` in its original formatting
    and the ``removed`` spans as end-exclusive word offsets.

    Null text is treated as empty. Texts shorter than a window and repeats within a single text are
    left intact. Duplicate rows count as one document and get identical results. Null ids sort last,
    and different texts with the same id are ordered by hash. Other columns are ignored, and empty
    input produces empty output. The input is scanned three times and shuffled once.
    """
    if window_words < 1 or minimiser_words < 1:
        raise ValueError("windows and minimisers need at least one word")
    keyed_docs = docs.select(
        *row_key(id_column, text_column),
        F.col(id_column).cast("bigint").alias("doc_id"),
        to_utf8(text_column).alias("text"),
    )
    runs = stored(
        _find_runs(keyed_docs, window_words, min(minimiser_words, window_words))
    )
    shared_runs = stored(_find_shared_runs(runs, runs_per_bucket))

    # Both joins reuse the same shuffle of the texts, and neither requires a sort.
    texts = spread(keyed_docs, *ROW_KEY_COLUMNS)
    texts_with_runs = texts.join(
        shared_runs.hint("shuffle_hash"), list(ROW_KEY_COLUMNS)
    )
    packed_runs = map_documents(
        texts_with_runs, lambda: _RunPacker(window_words), PACKED_SCHEMA
    )
    originals = _find_original_windows(packed_runs, window_words)
    annotations = shared_runs.join(originals, list(ROW_KEY_COLUMNS), "left")
    annotated = texts.join(
        annotations.hint("shuffle_hash"), list(ROW_KEY_COLUMNS), "left"
    )
    return map_documents(
        annotated, lambda: partial(_remove_repeated_spans, window_words), RESULT_SCHEMA
    )


def _find_runs(docs: DataFrame, window_words: int, phrase_words: int) -> DataFrame:
    common_flags = np.zeros(1 << SLOT_BITS, bool)
    common_flags[_find_common_phrase_slots(docs, phrase_words)] = True
    broadcast_flags = docs.sparkSession.sparkContext.broadcast(
        np.packbits(common_flags)
    )

    def find_batch_runs(is_common: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        indices, columns = find_minimiser_runs(
            texts, window_words, phrase_words, is_common
        )
        return pa.record_batch(
            {key: batch[key].take(indices) for key in ROW_KEY_COLUMNS} | columns
        )

    def make_kernel() -> BatchKernel:
        return partial(find_batch_runs, np.unpackbits(broadcast_flags.value))

    return map_text_batches(docs.drop("doc_id"), make_kernel, RUN_SCHEMA)


def _find_common_phrase_slots(docs: DataFrame, phrase_words: int) -> np.ndarray:
    """Return the hash slots (at most ``2 ** SLOT_BITS``) of phrases that are common in a sample.

    Using these phrases as minimisers would send many distinct windows to one bucket, so they get
    the lowest priority. The sample only affects skew, never the result.
    """

    def extract_phrases(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = hash_phrases(batch["text"].to_pylist(), phrase_words)
        deduped = np.concatenate(
            [np.unique(chunk) for chunk in np.split(hashes, offsets[1:-1])]
        )
        return pa.record_batch(
            {"phrase": deduped.view(np.int64), "slot": hashes_to_slots(deduped)}
        )

    stride = max(1, docs.count() // SAMPLED_DOCUMENTS)
    sample = docs.where(F.xxhash64(*ROW_KEY_COLUMNS) % stride == 0).select("text")
    phrases = map_text_batches(
        sample, lambda: extract_phrases, "phrase bigint, slot int"
    )
    counts = phrases.groupBy("phrase", "slot").count()
    common_slots = (
        counts.where(F.col("count") >= COMMON_PHRASE_MIN_DOCS).select("slot").distinct()
    )
    return common_slots.toArrow()["slot"].to_numpy()


def _find_shared_runs(runs: DataFrame, runs_per_bucket: int) -> DataFrame:
    """Collect each document's runs whose minimiser occurs more than once, with their buckets.

    Only these runs can contain duplicates. A minimiser with too many runs for one bucket is salted
    across several, and its runs are flagged as ``divided``.
    """
    recurring = stored(runs.groupBy("minimiser").count().where("count > 1"))
    hot_keys = recurring.where(F.col("count") > runs_per_bucket)
    joined = broadcast_or_salt(
        runs, hot_keys, ["minimiser"], [*ROW_KEY_COLUMNS, "start"], "left"
    )
    is_salted = F.isnotnull("count")
    shared_runs = joined.where(is_salted).unionByName(
        joined.where(~is_salted).join(recurring.drop("count"), "minimiser", "semi")
    )
    salt = F.pmod(
        F.xxhash64(*ROW_KEY_COLUMNS, "start"), F.ceil(F.col("count") / runs_per_bucket)
    )
    bucket = F.xxhash64("minimiser", salt)
    run = F.struct(
        "start", "n_windows", bucket.alias("bucket"), is_salted.alias("divided")
    )
    return shared_runs.groupBy(*ROW_KEY_COLUMNS).agg(F.collect_set(run).alias("runs"))


class _RunPacker:
    """Emits each shared run as one string, unless the task already emitted it for a smaller key."""

    def __init__(self, window_words: int):
        self._window_words = window_words
        self._sent: dict[bytes, tuple[int, int]] = {}
        self._bytes = 0

    def __call__(self, row: dict) -> Iterator[dict]:
        if self._bytes > DEDUP_CACHE_BYTES:
            self._sent, self._bytes = {}, 0
        words = row["text"].split()
        key = (row["row_id"], row["text_hash"])
        for run in row["runs"]:
            end = run["start"] + run["n_windows"] + self._window_words - 1
            packed = b" ".join(words[run["start"] : end])
            if key <= self._sent.get(packed, key):
                self._sent[packed] = key
                self._bytes += sys.getsizeof(packed)
                yield run | {"row_id": key[0], "text_hash": key[1], "packed": packed}


def _find_original_windows(packed_runs: DataFrame, window_words: int) -> DataFrame:
    """Collect each document's ranges of packed windows that do not occur in an earlier document."""

    def deduplicate_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", RUNS_PER_BUCKET // 4):
            runs = batch.sort_by([(key, "ascending") for key in ROW_KEY_COLUMNS])
            keys = np.column_stack([runs[key] for key in ROW_KEY_COLUMNS])
            doc_ranks = np.cumsum((keys != np.roll(keys, 1, axis=0)).any(axis=1))
            is_salted = runs["divided"].to_numpy(zero_copy_only=False)
            occurrences = find_first_occurrences(
                runs["packed"], doc_ranks, is_salted, window_words
            )
            run_indices, offsets, n, words = occurrences
            start = runs["start"].to_numpy()[run_indices] + offsets
            yield pa.record_batch(
                {key: runs[key].take(run_indices) for key in ROW_KEY_COLUMNS}
                | {
                    "start": start.astype(np.int32),
                    "n_windows": n.astype(np.int32),
                    "words": words,
                }
            )

    bucketed_runs = spread(packed_runs, "bucket").sortWithinPartitions("bucket")
    first_occurrences = bucketed_runs.mapInArrow(deduplicate_windows, ORIGINAL_SCHEMA)
    # First occurrences from salted buckets must still be deduplicated across buckets by "words".
    # Unsalted rows have empty "words" and are already final, so they are partitioned by document.
    unsalted_key = F.when(F.length("words") == 0, F.struct(*ROW_KEY_COLUMNS))
    rank = F.rank().over(
        Window.partitionBy("words", unsalted_key).orderBy(*ROW_KEY_COLUMNS)
    )
    return (
        first_occurrences.withColumn("rank", rank)
        .where("rank = 1")
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("start", "n_windows")).alias("originals"))
    )


def _remove_repeated_spans(window_words: int, row: dict) -> Iterator[dict]:
    text = row["text"]
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] > is_whitespace[1:]), len(text)
    )
    n_words = len(word_starts) - 1
    spans = _find_repeated_spans(row, n_words, window_words) if row["runs"] else []
    boundaries = [
        0,
        *(word_starts[index] for span in spans for index in span),
        len(text),
    ]
    yield {
        "doc_id": row["doc_id"],
        "text": b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        "n_words": n_words,
        "n_removed": sum(end - start for start, end in spans),
        "removed": spans,
    }


def _find_repeated_spans(
    row: dict, n_words: int, window_words: int
) -> list[tuple[int, int]]:
    """Return the merged word spans of windows in shared runs that are not first occurrences."""
    is_duplicate = np.zeros(n_words, bool)
    for intervals, value in ((row["runs"], True), (row["originals"] or (), False)):
        for interval in intervals:
            is_duplicate[
                interval["start"] : interval["start"] + interval["n_windows"]
            ] = value
    boundaries = np.flatnonzero(
        np.diff(is_duplicate, prepend=False, append=False)
    ).tolist()
    spans: list[tuple[int, int]] = []
    for start, end in zip(boundaries[::2], boundaries[1::2]):
        if spans and spans[-1][1] >= start:
            start = spans.pop()[0]
        spans.append((start, end + window_words - 1))
    return spans
