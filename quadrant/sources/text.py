"""Read text files with line numbers, write sorted text, and merge part files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrant.functions.numbers import floor_div
from quadrant.functions.paths import file_name_of
from quadrant.operators.skew import broadcast_if_small
from quadrant.sources.files import concatenate_files, write_files
from quadrant.sources.storage import Location
from quadrant.sources.tables import create_local_dataframe, stream_files
from quadrant.sources.workspace import checkpointed

LINES_PER_CHUNK = 50_000

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_ROW_IDS_PER_PARTITION = 1 << 33
_SPLIT_METADATA_COLUMNS = ("file_path", "file_block_start", "file_modification_time")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as one row per ``line``, splitting on LF, CR or CRLF."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as ``(file_name, line_no, line, arrived_at)``.

    ``arrived_at`` is the file's modification time.
    """
    return number_lines(_with_split_metadata(read_lines(spark, path)))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files in ``folder``. Use ``number_lines`` to number a micro-batch."""
    return _with_split_metadata(
        stream_files(spark, folder, "line string", "text", files_per_batch)
    )


def _with_split_metadata(lines_df: DataFrame) -> DataFrame:
    """Add the source file and input split metadata to each line."""
    return lines_df.select(
        "line", *(f"_metadata.{field}" for field in _SPLIT_METADATA_COLUMNS)
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add file names and per-file line numbers. The input must still be in scan order.

    Large files are read as multiple splits. Rows are numbered within each split and offset by the
    row count of the preceding splits, which avoids sorting the lines themselves.
    """
    indexed_df = checkpointed(
        lines_df.withColumn("row", F.monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    splits_df = (
        indexed_df.groupBy(*_SPLIT_METADATA_COLUMNS)
        .agg(F.count("*").alias("n"), F.max("row").alias("last_row"))
        .withColumn("shift", F.sum("n").over(cumulative_window) - F.col("last_row"))
        .withColumn("file_name", file_name_of(F.col("file_path")))
    )
    return indexed_df.join(
        broadcast_if_small(splits_df), list(_SPLIT_METADATA_COLUMNS)
    ).selectExpr(
        "file_name",
        "row + shift AS line_no",
        "line",
        "file_modification_time AS arrived_at",
    )


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write the ``line`` column so that it round-trips through ``read_lines``.

    A byte order mark at the start of a file is doubled, because readers drop the first one.
    """
    is_first_line = F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION == 0
    extra_bom = F.when(
        is_first_line & F.col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    lines_df.select(F.concat_ws("", extra_bom, "line")).write.text(folder)


def concat_lines_into_chunks(
    lines_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Concatenate each group's ``line`` values, ordered by ``line_no``, into bounded chunks.

    Returns ``group_columns``, an increasing ``chunk_no``, ``n_rows``, ``content`` and a
    hash-based ``file`` name.
    """
    chunk_no = floor_div(F.col("line_no"), LINES_PER_CHUNK).alias("chunk_no")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    chunks_df = lines_df.groupBy(*group_columns, chunk_no).agg(
        F.count("*").alias("n_rows"), file_text(sorted_lines).alias("content")
    )
    key_hash = F.sha2(F.to_json(F.struct(*group_columns, "chunk_no")), 256)
    return chunks_df.withColumn("file", F.concat(key_hash, F.lit(".txt")))


def file_text(lines: Column) -> Column:
    """Join an array of lines into newline-terminated text."""
    return F.concat(F.array_join(lines, "\n"), F.lit("\n"))


def merge_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Concatenate the text files in ``folder`` into the file ``target``, ordered by name."""
    target_folder, _, name = str(Location(spark, target)).rpartition("/")
    files_df = spark.read.load(folder, "binaryFile")
    parts_df = files_df.select(F.lit(name).alias("file"), F.col("path").alias("source"))
    if concatenate_files(parts_df, target_folder, "source").isEmpty():
        write_files(
            create_local_dataframe(spark, [(name, "")], "file string, content string"),
            target_folder,
        )
