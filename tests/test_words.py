import ast
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quadrant.functions.text import TokenRule
from quadrant.operators.words import count_words, frequent_words, sum_pairs
from quadrant.plans import word_counts
from quadrant.plans.word_table import WordCountTable
from quadrant.queries import words as queries
from quadrant.sources.tables import read_table, create_local_dataframe
from tests.compare import assert_matches_sql, assert_rows_equal, to_rows
from tests.odd_rows import EDGE_CASE_ROWS, WORDS, write_tables


def create_lines_df(spark, lines):
    return create_local_dataframe(spark, [(line,) for line in lines], "line string")


def read_lines(path: Path) -> list[str]:
    return path.read_bytes().decode().split("\n")[:-1]


def read_part_files(output_dir: Path) -> list[list[str]]:
    return [read_lines(path) for path in sorted(output_dir.glob("part-*"))]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (TokenRule.SINGLE_SPACE, {"": 3, "a": 1, "A\ta": 1, "b\vc": 1}),
        (TokenRule.TOKENIZED, {"a": 2, "A": 1, "b\vc": 1}),
        (TokenRule.WHITESPACE, {"a": 2, "A": 1, "b": 1, "c": 1}),
    ],
)
def test_token_rules(spark, rule, expected):
    assert_rows_equal(
        count_words(create_lines_df(spark, ["a  A\ta", "", "b\vc "]), rule),
        expected.items(),
    )


def test_drops_pair_lines_without_integer_count(spark):
    lines_df = create_lines_df(
        spark, ["a\t1", "b\tx", "c", "d\t 5", "a\t+2", "\t4", "e\t5.0", "a\tlast"]
    )
    assert_rows_equal(sum_pairs(lines_df), [("a", 3, 2), ("d", 5, 1)])


def test_large_counts_summing_to_zero_do_not_overflow(spark, tmp_path):
    pairs = [
        (sign, "part", n, f"a\t{sign}{'9' * 15}")
        for sign in "+-"
        for n in range(10_000)
    ]
    tables_dir = write_tables(tmp_path, pair_lines=pairs, book_lines=[(1, 1, "a")])
    assert_rows_equal(queries.sum_pair_lines(spark, tables_dir), [("a", 0, 20_000)])
    assert_rows_equal(
        queries.word_count_upsert(spark, tables_dir), [("a", 1, 2, False)]
    )


def test_single_space_output_is_python_tuples_merged_into_one_file(spark, tmp_path):
    words = [*WORDS, "", "tab\tinside"]
    (tmp_path / "book.txt").write_bytes(" ".join(words).encode() + b"\r\n")
    word_counts.count_single_space(spark, f"{tmp_path}/book.txt", f"{tmp_path}/out")

    merged_lines = read_lines(tmp_path / "out/merged.txt")
    assert merged_lines == sum(read_part_files(tmp_path / "out/parts"), [])
    assert sorted(merged_lines) == sorted(map(repr, Counter(words).items()))
    assert dict(map(ast.literal_eval, merged_lines)) == Counter(words)


@pytest.mark.parametrize(
    "job", [word_counts.count_tokenized, word_counts.count_in_two_stages]
)
def test_each_part_file_is_sorted_by_word(spark, setting, tmp_path, job):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    (tmp_path / "book.txt").write_bytes("\t".join(WORDS).encode())
    job(spark, f"{tmp_path}/book.txt", f"{tmp_path}/out")

    files = [
        [line.split("\t") for line in lines]
        for lines in read_part_files(tmp_path / "out")
    ]
    assert len(files) > 1 and all(pairs == sorted(pairs) for pairs in files)
    assert {word: int(n) for pairs in files for word, n in pairs} == Counter(WORDS)


@pytest.mark.parametrize(
    "job", [word_counts.count_tokenized, word_counts.count_single_space]
)
def test_rejects_existing_output_directory(spark, tmp_path, job):
    (tmp_path / "book.txt").write_text("kept\n")
    with pytest.raises(FileExistsError):
        job(spark, f"{tmp_path}/book.txt", str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["book.txt"]


def test_keys_are_globally_sorted_across_part_files(spark, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    word_counts.write_sorted_word_counts(
        create_lines_df(spark, WORDS), f"{tmp_path}/out"
    )
    files = read_part_files(tmp_path / "out")
    assert len(files) > 1
    assert sum(files, []) == [
        f"{word}\t{n}" for word, n in sorted(Counter(WORDS).items())
    ]


def test_multi_chunk_file_is_merged_in_order(spark, odd_tables, monkeypatch):
    monkeypatch.setattr("quadrant.sources.text.LINES_PER_CHUNK", 1000)
    merged_df = queries.merge_part_files(spark, odd_tables)
    assert_matches_sql(merged_df, queries.MERGED_FILES_SQL, odd_tables)


def test_merge_folders_prevents_path_traversal(spark, odd_tables, tmp_path):
    word_counts.merge_folders(
        read_table(spark, odd_tables, "pair_lines"), f"{tmp_path}/out"
    )
    output_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert {path.parent for path in output_files} == {tmp_path / "out"}
    assert len(output_files) == len({row[0] for row in EDGE_CASE_ROWS["pair_lines"]})


def test_merge_is_idempotent_and_order_independent_across_restarts(
    spark, odd_tables, tmp_path
):
    counts_df = count_words(
        read_table(spark, odd_tables, "book_lines"), TokenRule.WHITESPACE
    )
    pairs_df = read_table(spark, odd_tables, "pair_lines")
    for batch_df in (
        pairs_df.where("folder = 'out/b'"),
        pairs_df.where("folder > 'o'"),
        pairs_df,
        pairs_df,
    ):
        table = WordCountTable(spark, str(tmp_path))
        table.create(counts_df)
        table.merge(batch_df)
    assert_matches_sql(table.read(), queries.MERGED_COUNTS_SQL, odd_tables)


def generate_long_tailed_books() -> dict[int, list[str]]:
    rng = random.Random(0)
    words_per_book = {1: 120_000, 2: 30_000, 3: 5, 4: 0}
    return {
        book_id: [f"w{int(10 ** rng.uniform(0, 7))}" for _ in range(n_words)]
        for book_id, n_words in words_per_book.items()
    }


def write_books(output_dir: Path, books: dict[int, list[str]]) -> str:
    lines = [
        (book_id, start, " \t".join(words[start : start + 500]))
        for book_id, words in books.items()
        for start in range(0, len(words) + 1, 500)
    ]
    return write_tables(output_dir, book_lines=lines)


def test_vocabulary_estimates_are_within_five_percent(spark, tmp_path):
    books = generate_long_tailed_books()
    rows = queries.vocabulary_size_approx(spark, write_books(tmp_path, books)).collect()
    books[None] = sum(books.values(), [])
    assert Counter(row.book_id for row in rows) == Counter(books.keys())
    for book_id, n_words, n_distinct in rows:
        assert n_words == len(books[book_id])
        assert n_distinct == pytest.approx(len(set(books[book_id])), rel=0.05)


def test_includes_all_frequent_words_and_excludes_rare_words(spark, tmp_path):
    books = generate_long_tailed_books()
    counts = Counter(word for words in books.values() for word in words)
    rows = to_rows(queries.frequent_words_approx(spark, write_books(tmp_path, books)))
    total = counts.total()
    assert {word for word, *_ in rows} >= {
        word for word in counts if counts[word] >= total / 1000
    }
    for word, estimate, n_total in rows:
        assert n_total == total
        assert counts[word] >= total / 2000 >= abs(estimate - counts[word])


def test_frequent_words_is_empty_for_blank_text(spark):
    blank_df = spark.range(3).select(F.lit(" ").alias("line"))
    assert frequent_words(blank_df, TokenRule.TOKENIZED).isEmpty()
