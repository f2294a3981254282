"""Count byte-pair encoding (BPE) tokens without materializing token ids."""

import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from quadrant.llm.batches import TextKernel, map_texts, sizes_to_offsets
from quadrant.llm.vocabulary import (
    CHUNK_BATCH_BYTES,
    ChunkCache,
    split_into_chunks,
    plain_word_symbols,
    read_tokenizer,
)

MergeRanks = dict[tuple[str, str], int]


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, *, text_column: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each untruncated text.

    BOS and EOS tokens are not counted, and a special token within a text counts as one token.
    Null and empty texts have 0 tokens. Rows are counted independently, so duplicates are preserved
    and empty input gives empty output. An existing ``n_tokens`` column is overwritten.
    """
    config = read_tokenizer(tokenizer_path)
    merges = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
    ranks_bc = docs.sparkSession.sparkContext.broadcast(ranks)
    special_tokens = [token["content"] for token in config["added_tokens"]]
    counts = map_texts(
        text_column,
        lambda: _make_token_counter(ranks_bc.value, special_tokens),
        "bigint",
        CHUNK_BATCH_BYTES,
    )
    return docs.withColumn("n_tokens", counts)


def count_merges(word: str, ranks: MergeRanks) -> int:
    """Count the BPE merges applied to ``word``, in O(n log n) time.

    Symbols are stored in a doubly linked list, and a heap orders adjacent pairs by rank, then
    position. Stale entries, whose symbols changed after they were pushed, are skipped when popped.
    """
    get_rank = ranks.get
    heap = [
        (r, pos) for pos, r in enumerate(map(get_rank, pairwise(word))) if r is not None
    ]
    heapify(heap)
    # The trailing empty sentinel follows the last symbol and, as index -1, precedes the first.
    symbols = [*word, ""]
    prev_links = list(range(-1, len(word)))
    next_links = list(range(1, len(word) + 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        n_merges += 1
        if (rank := get_rank((symbols[prev_idx], merged))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := get_rank((merged, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


def _make_token_counter(ranks: MergeRanks, special_tokens: list[str]) -> TextKernel:
    longest_first = sorted(special_tokens, key=len, reverse=True)
    split_on_special_tokens = re.compile(
        "|".join(map(re.escape, longest_first)) or "(?!)"
    ).split
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_chunk_tokens(chunk: str) -> int:
        if word := plain_word_symbols(chunk):
            return len(word) - count_merges(word, ranks)
        parts = split_on_special_tokens(chunk)
        total = len(parts) - 1
        for part in parts:
            for word, _ in pre_tokenize(part):
                total += len(word) - count_merges(word, ranks)
        return total

    count_cache = ChunkCache(
        lambda chunks: pa.array(map(count_chunk_tokens, chunks), pa.int64())
    )

    def count_text_tokens(texts: list[bytes]) -> pa.Array:
        chunks = split_into_chunks(texts)
        counts = count_cache(chunks.distinct).to_numpy()
        return pa.array(
            np.diff(sizes_to_offsets(counts[chunks.sequence])[chunks.bounds])
        )

    return count_text_tokens
