"""Word counts over ``book_lines`` and ``pair_lines``."""

from pyspark.sql import DataFrame, SparkSession

from quadrant.functions.text import TokenRule
from quadrant.operators import words
from quadrant.plans import word_counts
from quadrant.plans.word_table import WordCountTable
from quadrant.sources.staging import as_text_files
from quadrant.sources.tables import read_table
from quadrant.sources.text import stream_lines
from quadrant.sources.workspace import output_path
from quadrant.streaming.counters import WordCounter

TOP_WORDS = 20

_SINGLE_SPACE_TOKENS_SQL = r"""
    SELECT unnest(regexp_split_to_array(regexp_replace(line, '\r$', ''), ' |\r\n|\n|\r')) AS word
    FROM book_lines"""
_TOKENS_SQL = r"""
    SELECT book_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM book_lines"""
_WHITESPACE_TOKENS_SQL = r"""
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f\v]+')) AS word FROM book_lines"""
_PAIR_PATTERN = (
    r"[[:space:]]*([^[:space:]][^\t]*)\t[[:space:]]*([+-]?[0-9]{1,15})[[:space:]]*"
)
_PAIR_FILE_LINES_SQL = r"""(
    SELECT folder, unnest(regexp_split_to_array(line, '[\r\n]')) AS line FROM pair_lines)"""


def _parse_pairs_sql(relation: str) -> str:
    return f"""
        SELECT folder, regexp_extract(line, '{_PAIR_PATTERN}', 1) AS word,
               regexp_extract(line, '{_PAIR_PATTERN}', 2)::BIGINT AS n
        FROM {relation} WHERE regexp_full_match(line, '{_PAIR_PATTERN}')"""


def word_count_single_space(spark: SparkSession, tables: str) -> DataFrame:
    """Split text files on single spaces and write the token counts to one merged file."""
    with as_text_files(read_table(spark, tables, "book_lines")) as books_dir:
        return word_counts.count_single_space(
            spark, books_dir, output_path(spark, "counts")
        )


SINGLE_SPACE_COUNTS_SQL = (
    f"SELECT word, count(*) AS n FROM ({_SINGLE_SPACE_TOKENS_SQL}) GROUP BY word"
)


def word_count_tokenized(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize text files on runs of whitespace and write sorted word count files."""
    with as_text_files(read_table(spark, tables, "book_lines")) as books_dir:
        return word_counts.count_tokenized(
            spark, books_dir, output_path(spark, "counts")
        )


def word_count_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Update the tokenized word counts incrementally as text files arrive."""
    counter = WordCounter(spark, output_path(spark, "word-counter"))
    with as_text_files(read_table(spark, tables, "book_lines")) as books_dir:
        counter.catch_up(stream_lines(spark, books_dir))
    return counter.read()


TOKEN_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({_TOKENS_SQL}) GROUP BY word"


def word_count_map_reduce(spark: SparkSession, tables: str) -> DataFrame:
    """Count words in map and reduce stages, with intermediate files of ``word<TAB>1`` lines."""
    with as_text_files(read_table(spark, tables, "book_lines")) as books_dir:
        return word_counts.count_in_two_stages(
            spark, books_dir, output_path(spark, "counts")
        )


WHITESPACE_COUNTS_SQL = (
    f"SELECT word, count(*) AS n FROM ({_WHITESPACE_TOKENS_SQL}) GROUP BY word"
)


def sum_pair_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Sum external mapper output by word, dropping lines without an integer count."""
    with as_text_files(read_table(spark, tables, "pair_lines")) as pairs_dir:
        return word_counts.reduce_pairs(spark, pairs_dir, output_path(spark, "counts"))


PAIR_SUMS_SQL = f"""
    SELECT word, sum(n)::BIGINT AS n, count(*) AS n_lines
    FROM ({_parse_pairs_sql(_PAIR_FILE_LINES_SQL)}) GROUP BY word"""


def merge_part_files(spark: SparkSession, tables: str) -> DataFrame:
    """Merge each folder's part files into one file and report its size and checksum."""
    lines = read_table(spark, tables, "pair_lines")
    return word_counts.merge_folders(lines, output_path(spark, "merged"))


MERGED_FILES_SQL = """
    SELECT folder, count(DISTINCT file_name) AS n_files, count(*) AS n_lines,
           sum(strlen(line) + 1)::BIGINT AS n_bytes,
           md5(string_agg(line || chr(10), '' ORDER BY file_name, line_no)) AS checksum
    FROM pair_lines GROUP BY folder"""


def split_document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Split documents into numbered lines, as a text-file reader would."""
    return words.split_lines(read_table(spark, tables, "documents"))


DOCUMENT_LINES_SQL = r"""
    SELECT doc_id, generate_subscripts(lines, 1)::BIGINT AS line_no, unnest(lines) AS line
    FROM (SELECT doc_id,
                 regexp_split_to_array(regexp_replace(text, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r')
                     AS lines
          FROM documents WHERE text <> '')"""


def sorted_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Write the counts globally sorted by word, and add a row number and running total."""
    lines = read_table(spark, tables, "book_lines")
    return word_counts.write_sorted_word_counts(lines, output_path(spark, "counts"))


NUMBERED_COUNTS_SQL = f"""
    SELECT word, n, row_number() OVER (ORDER BY word) AS word_no,
           (sum(n) OVER (ORDER BY word))::BIGINT AS running_n
    FROM ({TOKEN_COUNTS_SQL})"""


def top_words_per_book(spark: SparkSession, tables: str) -> DataFrame:
    """Return each book's twenty most frequent words and their relative frequencies."""
    lines = read_table(spark, tables, "book_lines")
    return words.top_words(lines, "book_id", TOP_WORDS, TokenRule.TOKENIZED)


TOP_WORDS_SQL = f"""
    SELECT book_id, (row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word))::INT AS place,
           word, n, n / sum(n) OVER (PARTITION BY book_id) AS share
    FROM (SELECT book_id, word, count(*) AS n FROM ({_TOKENS_SQL}) GROUP BY ALL)
    QUALIFY place <= {TOP_WORDS}"""


def token_rule_differences(spark: SparkSession, tables: str) -> DataFrame:
    """Return the words whose counts differ across the three tokenization rules."""
    return words.compare_token_rules(read_table(spark, tables, "book_lines"))


RULE_DIFFERENCES_SQL = f"""
    SELECT word, coalesce(s.n, 0) AS n_space, coalesce(t.n, 0) AS n_tokenized,
           coalesce(w.n, 0) AS n_whitespace
    FROM ({SINGLE_SPACE_COUNTS_SQL}) s
    FULL JOIN ({TOKEN_COUNTS_SQL}) t USING (word)
    FULL JOIN ({WHITESPACE_COUNTS_SQL}) w USING (word)
    WHERE n_space <> n_tokenized OR n_tokenized <> n_whitespace"""


def word_count_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Create a word count table from the books and merge every folder of pair lines into it."""
    table = WordCountTable(spark, output_path(spark, "word-table"))
    table.create(
        words.count_words(read_table(spark, tables, "book_lines"), TokenRule.WHITESPACE)
    )
    table.merge(read_table(spark, tables, "pair_lines"))
    return table.read()


MERGED_COUNTS_SQL = f"""
    SELECT word, (coalesce(books.n, 0) + coalesce(batches.n, 0))::BIGINT AS n,
           coalesce(n_batches, 0) AS n_batches, books.n IS NULL AS inserted
    FROM ({WHITESPACE_COUNTS_SQL}) books
    FULL JOIN (SELECT word, sum(n) AS n, count(DISTINCT folder) AS n_batches
               FROM ({_parse_pairs_sql("pair_lines")}) GROUP BY word) batches USING (word)"""


def vocabulary_size_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct words per book and overall using sketches."""
    lines = read_table(spark, tables, "book_lines")
    return words.estimate_vocabulary(lines, "book_id", TokenRule.TOKENIZED)


def frequent_words_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate counts for the words that make up at least 0.1% of all tokens."""
    return words.frequent_words(
        read_table(spark, tables, "book_lines"), TokenRule.TOKENIZED
    )
