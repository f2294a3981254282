import json
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quadrant.llm.vocabulary import read_tokenizer
from quadrant.sources.tables import create_local_dataframe
from quadrant.sources.workspace import stored
from tests.llm.texts import generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = ("score", "row", "copy", "secrets", "fingerprint", "length")


def run_stages(spark, rows: list[tuple]) -> list[list[dict]]:
    docs_df = create_local_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, ""))
        results.append(docs_df.toArrow().to_pylist())
    return results


def test_each_stage_processes_previous_stage_output(spark):
    clean = [(n, generate_text(n, 80), "aa", f"src{n % 3}", None) for n in range(60)]
    # Fake credential for testing only.
    secret_doc = (70, generate_text(70, 40) + " password=madeup123 kalo", None, None, 5)
    long_doc = (71, generate_text(71, 30_000), "aa", "src9", None)
    rejected = [
        (n, text, "aa", "src0", None) for n, text in enumerate([None, "", "1 2"], 80)
    ]
    duplicates = [clean[0], (90, clean[1][1].replace(" ", "\n"), "aa", "src0", None)]
    null_id_doc = (None, generate_text(72, 50), "aa", "src1", None)
    rows = [*clean, secret_doc, long_doc, null_id_doc, *rejected, *duplicates]
    language_filtered, deduplicated, redacted, mixed, packed = run_stages(spark, rows)

    expected_ids = [*range(60), 70, 71, None]
    assert Counter(row["doc_id"] for row in language_filtered) == Counter(
        [*expected_ids, 0, 90]
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(expected_ids)
    expected_texts = {row["doc_id"]: row["text"] for row in deduplicated}
    expected_texts[70] = generate_text(70, 40) + " [REDACTED] kalo"
    assert {row["doc_id"]: row["text"] for row in redacted} == expected_texts
    assert all(row["n_chars"] == len(row["text"]) for row in redacted)
    assert all(row in redacted for row in mixed)
    counts_by_id = Counter(row["doc_id"] for row in mixed)
    assert max(counts_by_id.values()) > 1
    assert Counter(row["doc_id"] for row in packed if row["piece"] == 0) == counts_by_id
    assert all(zlib.crc32(row["ids"]) == row["ids_crc32"] for row in packed)


def test_all_stages_handle_empty_input(spark):
    assert run_stages(spark, []) == [[]] * 5


def test_sample_documents_pack_close_to_sequence_capacity(spark, sample_tables):
    lengths_df = (
        corpus_pipeline.run(spark, sample_tables).groupBy("sequence_id").sum("length")
    )
    lengths = [length for _, length in lengths_df.collect()]
    assert max(lengths) <= 1024 and sum(lengths) / len(lengths) == pytest.approx(
        1024, rel=0.05
    )


def test_output_sequences_decode_to_redacted_text(spark, tmp_path):
    # Fake credential for testing only.
    rows = [
        (n, generate_text(n, 60) + " password=madeup123", "aa", "src0", None)
        for n in range(40)
    ]
    create_local_dataframe(spark, rows, SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/sequences"])

    tokenizer = Tokenizer.from_str(json.dumps(read_tokenizer()))
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert len(sequences) > 1
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 1024
        for doc_id, (start, end) in zip(
            sequence.doc_ids, pairwise([*sequence.offsets, len(ids)])
        ):
            assert (
                tokenizer.decode(ids[start : end - 1])
                == generate_text(doc_id, 60) + " [REDACTED]"
            )
            assert ids[end - 1] == 2
