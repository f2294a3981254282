"""Read and write image files named ``<image_id>.<extension>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.functions.paths import file_name_of
from quadrant.sources.files import write_files
from quadrant.sources.storage import Location

IDS_PER_FOLDER = 100_000


def write_images(images_df: DataFrame, folder: str) -> None:
    """Write each non-empty image as ``.ppm`` if its URL has that suffix, otherwise as ``.bin``."""
    Location(images_df.sparkSession, folder).make_folder()
    extension = F.when(F.col("url").rlike(r"(?i)\.ppm\z"), "ppm").otherwise("bin")
    subfolder = F.expr(f"image_id div {IDS_PER_FOLDER}")
    path = F.format_string("%d/%d.%s", subfolder, "image_id", extension)
    write_files(
        images_df.where(F.length("content") > 0).withColumn("file", path), folder
    )


def scan_images(spark: SparkSession, folder: str, pattern: str = "*.ppm") -> DataFrame:
    """Recursively read matching files under ``folder`` as ``(image_id, file_name, content)``.

    Files with a non-numeric name use a hash of their path as the ID.
    """
    df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    files_df = df.withColumn("file_name", file_name_of(F.col("_metadata.file_path")))
    parsed_id = F.regexp_extract("file_name", r"\A(-?[0-9]+)\.[^.]*\z", 1).try_cast(
        "bigint"
    )
    image_id = F.coalesce(parsed_id, F.xxhash64("path"))
    return files_df.select(image_id.alias("image_id"), "file_name", "content")
