"""Word-count jobs that read and write text files. All fail if the output folder already exists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.functions.paths import file_safe
from quadrant.functions.text import TokenRule, format_tsv_line, format_tuple_line
from quadrant.operators.words import count_words, number_words, sum_pairs, words
from quadrant.sources.files import concatenate_files, write_files
from quadrant.sources.storage import Location
from quadrant.sources.text import (
    concat_lines_into_chunks,
    merge_folder,
    read_lines,
    write_lines,
)
from quadrant.sources.workspace import checkpointed, temporary_path


def count_single_space(
    spark: SparkSession, input_path: str, output_folder: str
) -> DataFrame:
    """Count tokens delimited by single spaces, including empty tokens.

    Writes ``('word', n)`` lines to ``parts/`` and concatenates them into ``merged.txt``.
    """
    Location(spark, output_folder).require_absent()
    counts = checkpointed(
        count_words(read_lines(spark, input_path), TokenRule.SINGLE_SPACE)
    )
    counts.select(format_tuple_line(F.col("word"), F.col("n"))).write.text(
        f"{output_folder}/parts"
    )
    merge_folder(spark, f"{output_folder}/parts", f"{output_folder}/merged.txt")
    return counts


def count_tokenized(
    spark: SparkSession, input_path: str, output_folder: str
) -> DataFrame:
    """Count words delimited by runs of whitespace; write sorted files of ``word<TAB>n`` lines."""
    Location(spark, output_folder).require_absent()
    counts = checkpointed(
        count_words(read_lines(spark, input_path), TokenRule.TOKENIZED)
    )
    _write_counts(counts.sortWithinPartitions("word"), output_folder)
    return counts


def map_words(spark: SparkSession, input_path: str, output_folder: str) -> None:
    """Run the map stage: write a ``word<TAB>1`` line for every occurrence of a word."""
    occurrences = words(read_lines(spark, input_path), TokenRule.WHITESPACE)
    write_lines(
        occurrences.select(format_tsv_line(F.col("word"), F.lit(1)).alias("line")),
        output_folder,
    )


def reduce_pairs(spark: SparkSession, input_path: str, output_folder: str) -> DataFrame:
    """Run the reduce stage: sum the counts per word; write sorted files of ``word<TAB>n`` lines."""
    Location(spark, output_folder).require_absent()
    sums = checkpointed(sum_pairs(read_lines(spark, input_path)))
    _write_counts(sums.sortWithinPartitions("word"), output_folder)
    return sums


def count_in_two_stages(
    spark: SparkSession, input_path: str, output_folder: str
) -> DataFrame:
    """Run the map and reduce stages, writing the intermediate pairs to a temporary folder."""
    Location(spark, output_folder).require_absent()
    with temporary_path(spark, "pairs") as pairs_path:
        map_words(spark, input_path, pairs_path)
        return reduce_pairs(spark, pairs_path, output_folder).select("word", "n")


def write_sorted_word_counts(lines: DataFrame, output_folder: str) -> DataFrame:
    """Write count files globally sorted by word; return the numbered counts."""
    Location(lines.sparkSession, output_folder).require_absent()
    counts = checkpointed(count_words(lines, TokenRule.TOKENIZED))
    _write_counts(counts.orderBy("word"), output_folder)
    return number_words(counts)


def merge_folders(lines: DataFrame, output_folder: str) -> DataFrame:
    """Merge ``(folder, file_name, line_no, line)`` into one file per folder.

    The text is shuffled only once, then chunks of the part files are sorted and written in parallel.
    Returns ``(folder, n_files, n_lines, n_bytes, checksum)``.
    """
    spark = lines.sparkSession
    merged_name = F.concat(file_safe(F.col("folder")), F.lit(".txt"))
    with temporary_path(spark, "chunks") as staging_path:
        chunks = write_files(
            concat_lines_into_chunks(lines, ["folder", "file_name"]), staging_path
        )
        source_path = F.concat(F.lit(f"{Location(spark, staging_path)}/"), "file")
        parts = chunks.withColumns({"source": source_path, "file": merged_name})
        manifest = concatenate_files(parts, output_folder, "file_name", "chunk_no")
    folder_stats = parts.groupBy("file", "folder").agg(
        F.count_distinct("file_name").alias("n_files"), F.sum("n_rows").alias("n_lines")
    )
    return folder_stats.join(manifest, "file").drop("file")


def _write_counts(counts: DataFrame, folder: str) -> None:
    counts.select(format_tsv_line(F.col("word"), F.col("n"))).write.text(folder)
