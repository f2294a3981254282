"""Queries over the fetched images in ``image_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.functions.payloads import encode_payload
from quadrant.operators.findings import find_images_without_detections
from quadrant.operators.pictures import score_images
from quadrant.sources.pictures import scan_images, write_images
from quadrant.sources.tables import read_table, read_tables
from quadrant.sources.workspace import output_path


def scan_image_folder(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the fetched images in a directory, then scan it and list the image files found."""
    image_dir = output_path(spark, "pictures")
    write_images(read_table(spark, tables, "image_files"), image_dir)
    return scan_images(spark, image_dir).selectExpr(
        "image_id",
        "file_name",
        "bigint(length(content)) AS n_bytes",
        "md5(content) AS checksum",
    )


IMAGE_FILES_SQL = """
    SELECT image_id, image_id || '.ppm' AS file_name, octet_length(content) AS n_bytes,
           md5(content) AS checksum
    FROM image_files WHERE octet_length(content) > 0 AND regexp_matches(url, '[.][pP][pP][mM]$')"""


def encode_image_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every stored image as a base64 response payload."""
    images = read_table(spark, tables, "image_files")
    payloads = images.select(
        "image_id", encode_payload(F.col("content")).alias("payload")
    )
    return payloads.withColumn("n_chars", F.octet_length("payload").cast("bigint"))


PAYLOADS_SQL = """
    SELECT image_id, to_base64(content) AS payload, length(payload) AS n_chars FROM image_files"""


def score_images_batch(
    spark: SparkSession, tables: str, scorer: str = "pixel_statistics"
) -> DataFrame:
    """Apply a scorer to every image; the default computes grey-level, edge and colour statistics."""
    return score_images(read_table(spark, tables, "image_files"), scorer)


def images_without_detections(spark: SparkSession, tables: str) -> DataFrame:
    """For each analysis, list the images that have no detections and so pass through unchanged."""
    table_names = ("image_files", "face_candidates", "cascade_windows", "segment_masks")
    return find_images_without_detections(*read_tables(spark, tables, *table_names))


IMAGES_WITHOUT_DETECTIONS_SQL = """
    SELECT image_id, analysis, url
    FROM (SELECT *, unnest(['network', 'cascade', 'large', 'light']) AS analysis FROM image_files)
    ANTI JOIN (
        SELECT image_id, 'network' AS analysis FROM face_candidates
        WHERE class_id = 1 AND isfinite(confidence) AND confidence::DOUBLE >= 0.85
        UNION SELECT image_id, 'cascade' FROM cascade_windows
        UNION SELECT image_id, model FROM segment_masks WHERE model IN ('large', 'light')
    ) USING (image_id, analysis)"""
