"""Tokenize documents and split them into pieces that each fit in one training sequence."""

import json
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quadrant.llm.batches import (
    BatchKernel,
    map_text_batches,
    sizes_to_offsets,
    concat_ranges,
    to_utf8,
)
from quadrant.llm.vocabulary import (
    CHUNK_BATCH_BYTES,
    ChunkCache,
    split_into_chunks,
    load_tokenizer,
    plain_word_symbols,
    read_tokenizer,
)

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")


def token_pieces(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns rows with ``PIECE_SCHEMA``. ``piece`` is zero-based, ``start`` is its token offset in
    the document, and ``ids`` holds little-endian uint32 values. Every piece except a document's
    first has exactly ``capacity`` tokens.

    A null or empty text produces one piece containing only ``end_id``. Rows are processed
    independently, even if their ids are duplicated or null. Other columns are ignored, and empty
    input gives empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    sc = docs.sparkSession.sparkContext
    config_bc = sc.broadcast(json.dumps(read_tokenizer(tokenizer_path)))

    def tokenize_batch(
        token_cache: ChunkCache, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        ids, offsets = _encode_texts(batch["text"].to_pylist(), token_cache)
        ids_with_eos = np.insert(ids, offsets[1:], end_id)
        return _split_into_pieces(
            batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
        )

    def make_kernel() -> BatchKernel:
        tokenizer = load_tokenizer(config_bc.value)
        return partial(tokenize_batch, ChunkCache(partial(_encode_chunks, tokenizer)))

    texts = docs.select(F.col(id_column).cast("bigint"), to_utf8(text_column)).toDF(
        "doc_id", "text"
    )
    return map_text_batches(texts, make_kernel, PIECE_SCHEMA, CHUNK_BATCH_BYTES)


def _encode_chunks(tokenizer: Tokenizer, chunks: list[str]) -> pa.Array:
    tokenize_word = tokenizer.model.tokenize
    ids, offsets = [], [0]
    for chunk in chunks:
        if word := plain_word_symbols(chunk):
            ids += [token.id for token in tokenize_word(word)]
        else:
            ids += tokenizer.encode(chunk, add_special_tokens=False).ids
        offsets.append(len(ids))
    return _to_binary_array(np.array(ids, TOKEN_ID_DTYPE), np.diff(offsets))


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def _encode_texts(
    texts: list[bytes], token_cache: ChunkCache
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts, and per-text offsets into them."""
    chunks = split_into_chunks(texts)
    encoded = token_cache(chunks.distinct)
    lengths = pc.binary_length(encoded).to_numpy() // TOKEN_ID_DTYPE.itemsize
    offsets = sizes_to_offsets(lengths[chunks.sequence])[chunks.bounds]
    ordered_ids = encoded.take(chunks.sequence)
    return np.frombuffer(ordered_ids.buffers()[2], TOKEN_ID_DTYPE, offsets[-1]), offsets


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-sizes // capacity)
    doc_idx = np.repeat(np.arange(len(sizes)), n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    end = sizes[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": _to_binary_array(ids, end - start).cast(pa.binary()),
        }
    )
