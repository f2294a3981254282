"""Face detection over the network's ``face_candidates`` and the cascade's ``cascade_windows``."""

from pyspark.sql import DataFrame, SparkSession

from quadrant.operators.detections import non_max_suppression
from quadrant.operators.findings import compare_detectors
from quadrant.operators.pictures import decode_valid_images
from quadrant.plans import annotation
from quadrant.sources.picture_models import (
    get_latest_cascade,
    get_latest_model,
    onnx_network,
)
from quadrant.sources.tables import read_table, read_tables, stream_table
from quadrant.sources.workspace import output_path
from quadrant.streaming.detections import DetectionStream


def suppress_overlapping_boxes(spark: SparkSession, tables: str) -> DataFrame:
    """Apply greedy non-maximum suppression (NMS) to the network's candidate boxes."""
    return non_max_suppression(read_table(spark, tables, "face_candidates"))


def detect_faces_network(spark: SparkSession, tables: str) -> DataFrame:
    """Apply NMS, filter by confidence, then scale the bounding boxes to pixels and draw them."""
    candidates, images = read_tables(spark, tables, "face_candidates", "image_files")
    return annotation.annotate_network_faces(
        candidates, images, output_path(spark, "annotated")
    )


def detect_faces_cascade(spark: SparkSession, tables: str) -> DataFrame:
    """Group similar windows and draw a bounding box for each group with enough neighbours."""
    windows, images = read_tables(spark, tables, "cascade_windows", "image_files")
    return annotation.annotate_cascade_faces(
        windows, images, output_path(spark, "annotated")
    )


def annotate_faces_network_from_pixels(spark: SparkSession, tables: str) -> DataFrame:
    """Run the latest saved face network on every image and draw its high-confidence boxes."""
    images, models = read_tables(spark, tables, "image_files", "picture_models")
    network = onnx_network(get_latest_model(models, "network"))
    return annotation.with_network(decode_valid_images(images), network).write(
        output_path(spark, "annotated")
    )


def annotate_faces_cascade_from_pixels(spark: SparkSession, tables: str) -> DataFrame:
    """Run the latest saved cascade on every image, group its windows and draw the face boxes."""
    images, stumps = read_tables(spark, tables, "image_files", "cascade_stumps")
    cascade = get_latest_cascade(stumps)
    return annotation.with_cascade(decode_valid_images(images), cascade).write(
        output_path(spark, "annotated")
    )


def draw_face_boxes(spark: SparkSession, tables: str) -> DataFrame:
    """Draw every high-confidence face box on its image and write the annotated images."""
    candidates, images = read_tables(spark, tables, "face_candidates", "image_files")
    return annotation.draw_confident_boxes(
        candidates, images, output_path(spark, "annotated")
    )


def scale_detections_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Scale streaming high-confidence boxes to pixel coordinates, emitting each exactly once."""
    images = read_table(spark, tables, "image_files")
    job = DetectionStream(spark, output_path(spark, "detections"), sizes=images)
    job.catch_up(stream_table(spark, tables, "face_candidates"))
    return job.read()


# isfinite is needed: DuckDB skips range filters that Parquet statistics satisfy, but those omit NaN.
PIXEL_BOXES_SQL = """
    SELECT DISTINCT image_id, det_id, confidence,
           trunc(x0::DOUBLE * width)::INT AS px0, trunc(y0::DOUBLE * height)::INT AS py0,
           trunc(x1::DOUBLE * width)::INT AS px1, trunc(y1::DOUBLE * height)::INT AS py1
    FROM face_candidates
    LEFT JOIN (SELECT * FROM image_files WHERE width IS NOT NULL AND height IS NOT NULL)
        USING (image_id)
    WHERE class_id = 1 AND isfinite(confidence) AND confidence::DOUBLE >= 0.85
      AND isfinite(x0 + y0 + x1 + y1) AND greatest(abs(x0), abs(y0), abs(x1), abs(y1)) <= 10"""


def detector_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """For each image, count the boxes from each face detector that match a box from the other."""
    table_names = ("image_files", "face_candidates", "cascade_windows")
    return compare_detectors(*read_tables(spark, tables, *table_names))


DETECTOR_AGREEMENT_SQL = f"""
    WITH boxes AS ({PIXEL_BOXES_SQL}),
    windows AS (
        SELECT DISTINCT image_id, x::HUGEINT AS x, y::HUGEINT AS y, w, h FROM cascade_windows),
    matches AS (
        SELECT image_id, count(DISTINCT det_id) AS boxes, count(DISTINCT (x, y, w, h)) AS windows
        FROM (SELECT *, greatest(least(px1, x + w) - greatest(px0, x), 0)
                        * greatest(least(py1, y + h) - greatest(py0, y), 0) AS shared
              FROM boxes JOIN windows USING (image_id))
        WHERE shared > 0
          AND 2 * shared >= (px1::HUGEINT - px0) * (py1 - py0) + w::HUGEINT * h - shared
        GROUP BY image_id)
    SELECT image_id,
           (SELECT count(*) FROM boxes b WHERE b.image_id = f.image_id) AS n_boxes,
           (SELECT count(*) FROM windows w WHERE w.image_id = f.image_id) AS n_windows,
           coalesce(m.boxes, 0) AS boxes_confirmed, coalesce(m.windows, 0) AS windows_confirmed
    FROM image_files f LEFT JOIN matches m USING (image_id)
    WHERE width IS NOT NULL AND height IS NOT NULL"""
