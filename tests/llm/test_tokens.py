import json
import os
import resource
import zlib
from concurrent.futures import ProcessPoolExecutor
from itertools import product
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quadrant.llm import queries
from quadrant.llm.token_counts import count_merges, count_tokens
from quadrant.llm.token_pieces import token_pieces
from quadrant.llm.vocabulary import (
    DEFAULT_TOKENIZER,
    ChunkCache,
    split_into_chunks,
    load_tokenizer,
    read_tokenizer,
)
from tests.compare import assert_rows_equal, to_rows, run_sql
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents

TOKENIZER = Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
)
PROC_STATM_PATH = Path("/proc/self/statm")
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'sta1éЖ×\u00a0\u0085\u2003😀",
    "<|endoftext|>",
    "'ll",
    "the",
]


def reference_token_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        offsets = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for chunk_index, (start, end) in enumerate(zip(offsets, offsets[1:])):
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_chunked_tokenization_matches_full_text(texts):
    chunks = split_into_chunks([text.encode() for text in texts])
    for text, start, end in zip(texts, chunks.bounds, chunks.bounds[1:]):
        text_chunks = chunks.distinct.take(chunks.sequence[start:end]).to_pylist()
        assert [
            token for chunk in text_chunks for token in reference_token_ids(chunk)
        ] == reference_token_ids(text)


def test_cache_recomputes_chunks_only_after_eviction(monkeypatch):
    computed = []
    cache = ChunkCache(
        lambda chunks: computed.extend(chunks) or pa.array(chunks, pa.string())
    )
    for limit, chunks in ((1000, "ab"), (1000, "cba"), (1000, ""), (1, "ad")):
        monkeypatch.setattr("quadrant.llm.vocabulary.CACHE_BYTES", limit)
        assert cache(pa.array(list(chunks), pa.large_string())).to_pylist() == list(
            chunks
        )
    assert computed == list("abcad")


def resident_bytes_after_tasks(n_tasks: int) -> int:
    tokenizer_json = json.dumps(read_tokenizer())
    for _ in range(n_tasks):
        model = load_tokenizer(tokenizer_json).model
        for letters in product("bcdfgkqxz", repeat=4):
            model.tokenize("".join(letters) * 3)
    return int(PROC_STATM_PATH.read_text().split()[1]) * resource.getpagesize()


@pytest.mark.skipif(not PROC_STATM_PATH.exists(), reason="needs Linux")
def test_repeated_tokenizer_loads_do_not_leak_worker_memory():
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        baseline_rss, final_rss = executor.map(resident_bytes_after_tasks, [4, 20])
    assert final_rss - baseline_rss < 30 << 20


def test_merges_apply_by_rank_then_left_to_right():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, [(1, None)], []])
def test_token_counts_match_reference_tokenizer(spark, rows):
    counts_df = count_tokens(documents(spark, rows, "n_tokens", "other"))
    expected = [
        (doc_id, len(reference_token_ids(text)), "extra") for doc_id, text in rows
    ]
    assert_rows_equal(counts_df.drop("text"), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, [(1, None)], []])
def test_chunk_token_ids_match_reference_tokenizer(spark, rows):
    chunks_df = token_pieces(
        documents(spark, rows, "ids", "length"), capacity=351, end_id=2
    )
    assert_rows_equal(chunks_df, reference_chunks(rows, 351))


def test_rejects_tokenizer_incompatible_with_chunking(tmp_path):
    tokenizer_config = read_tokenizer()
    tokenizer_config["added_tokens"][0]["content"] = "<end of text>"
    (tmp_path / "spaced.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="plain byte-level"):
        read_tokenizer(str(tmp_path / "spaced.json"))


def test_token_queries_cover_all_sample_documents(spark, sample_tables):
    rows = to_rows(run_sql("SELECT doc_id, text FROM documents", sample_tables))
    sizes = [
        (doc_id, len(text.encode()), len(reference_token_ids(text)))
        for doc_id, text in rows
    ]
    counts_df = queries.document_token_counts(spark, sample_tables)
    assert_rows_equal(counts_df, [(*size, size[2] > 1024) for size in sizes])

    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(rows, 1024)
    ]
    packed_df = queries.packed_sequences(spark, sample_tables)
    assert_rows_equal(packed_df.select(packed_df.columns[:5]), expected)
