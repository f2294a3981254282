"""Load byte-level BPE tokenizers and split texts into chunks that tokenize independently.

Most chunks are frequently repeated single words, so each task caches their tokenization.
"""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quadrant.llm.batches import sizes_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CHUNK_BATCH_BYTES = 2 << 20
CHUNKS_PER_CALL = 2048
CACHE_BYTES = 24 << 20

# Latin and Cyrillic letters that are stable across Unicode versions, and their byte-level symbols.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]*")
_SYMBOLS = [
    ByteLevel(add_prefix_space=False).pre_tokenize_str(chr(code))[0][0]
    for code in range(0x500)
]


class Chunks(NamedTuple):
    """Dictionary-encoded text chunks.

    Text ``i`` is the concatenation of ``distinct[j] for j in sequence[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    sequence: np.ndarray
    bounds: np.ndarray


def split_into_chunks(texts: list[bytes]) -> Chunks:
    """Split texts where the byte-level pre-tokenizer ends a word regardless of context.

    These boundaries are before a space or line feed that follows a visible character, after a line
    feed between two visible characters, and before a full stop or comma that follows a letter.
    """
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_visible_lead_byte = (data >= 0xC3) & (data <= 0xDF)

    text_offsets = sizes_to_offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_whitespace[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[2:-1] |= is_visible_lead_byte[:-2] & is_whitespace[2:]
    is_boundary[text_offsets] = True
    is_boundary[1:-1] |= (
        is_boundary[:-2]
        & (data[:-1] == ord("\n"))
        & (is_visible | is_visible_lead_byte)[1:]
    )
    offsets = np.flatnonzero(is_boundary)

    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return Chunks(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(offsets, text_offsets),
    )


def plain_word_symbols(chunk: str) -> str | None:
    """Return the byte-level symbols of a chunk known to be a single word, otherwise ``None``.

    This fast path avoids the cost of pre-tokenization.
    """
    return chunk.translate(_SYMBOLS) if _PLAIN_WORD.fullmatch(chunk) else None


class ChunkCache:
    """A cache of per-chunk ``compute`` results, limited to roughly ``CACHE_BYTES``.

    Entries are stored in two Arrow arrays, which use a fifth of the memory of a Python dict.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._forget()

    def __call__(self, distinct_chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._values.nbytes > CACHE_BYTES:
            self._forget()
        input_idx = pc.index_in(self._chunks, distinct_chunks)
        cache_idx = np.full(len(distinct_chunks), -1)
        cache_idx[input_idx.drop_null()] = pc.indices_nonzero(input_idx.is_valid())
        miss_idx = np.flatnonzero(cache_idx < 0)
        cache_idx[miss_idx] = len(self._chunks) + np.arange(len(miss_idx))

        misses = distinct_chunks.take(miss_idx)
        batches = (
            misses.slice(i, CHUNKS_PER_CALL)
            for i in range(0, len(misses), CHUNKS_PER_CALL)
        )
        computed = [self._compute(batch.to_pylist()) for batch in batches]
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._values = pa.concat_arrays([self._values, *computed])
        return self._values.take(cache_idx)

    def _forget(self) -> None:
        self._chunks, self._values = pa.array([], pa.large_string()), self._compute([])


def read_tokenizer(path: str | None = None) -> dict:
    """Read a ``tokenizers`` JSON config, defaulting to the one in ``$TOKENIZER_DIR``.

    Raises ``ValueError`` if ``split_into_chunks`` would change the tokenizer's output.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    config = json.loads(Path(path).read_bytes())
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return config | {"truncation": None, "padding": None}


def load_tokenizer(config_json: str) -> Tokenizer:
    """Create a per-task tokenizer with the library's built-in word cache disabled.

    That cache is thread-local and outlives its tokenizer, so a reused Spark worker would leak
    several megabytes per task. ``ChunkCache`` is used instead.
    """
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.model._resize_cache(0)
    return tokenizer


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_chunks = split_into_chunks(
        [token["content"].encode() for token in added_tokens]
    )
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len(added_chunks.sequence) == len(added_tokens)
        and not any(plain_word_symbols(token["content"]) for token in added_tokens)
    )
