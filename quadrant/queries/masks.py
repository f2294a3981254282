"""Queries over the segmentation masks in ``segment_masks``."""

from pyspark.sql import DataFrame, SparkSession

from quadrant.operators.mask_matching import find_best_matches
from quadrant.operators.masks import MODELS, build_label_map
from quadrant.operators.pictures import decode_valid_images
from quadrant.plans.annotation import annotate_segments, with_segmenters
from quadrant.sources.picture_models import get_latest_model, onnx_segmenter
from quadrant.sources.tables import read_table, read_tables
from quadrant.sources.workspace import output_path

_PIXELS_SQL = """
    SELECT DISTINCT image_id, model, mask_id, area, span.y, unnest(range(span.x0, span.x1)) AS x
    FROM (SELECT * EXCLUDE (spans), unnest(spans) AS span FROM segment_masks)
    WHERE span.y IS NOT NULL"""
_OWNED_PIXELS_SQL = f"""
    SELECT * FROM ({_PIXELS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY image_id, model, y, x ORDER BY area, mask_id DESC) = 1"""


def segment_overlay(spark: SparkSession, tables: str) -> DataFrame:
    """Overlay masks largest first so small objects stay visible; count visible pixels per mask."""
    masks, images = read_tables(spark, tables, "segment_masks", "image_files")
    return annotate_segments(masks, images, output_path(spark, "annotated"))


VISIBLE_PIXELS_SQL = f"""
    SELECT image_id, model, mask_id,
           (row_number() OVER (PARTITION BY image_id, model ORDER BY area DESC, mask_id))::INT
               AS paint_order,
           coalesce(n, 0) AS visible_pixels
    FROM (SELECT DISTINCT image_id, model, mask_id, area FROM segment_masks)
    LEFT JOIN (SELECT image_id, model, mask_id, count(*) AS n FROM ({_OWNED_PIXELS_SQL}) GROUP BY ALL)
        USING (image_id, model, mask_id)"""


def annotate_segments_from_pixels(spark: SparkSession, tables: str) -> DataFrame:
    """Run the latest large and light segmentation models on every image and overlay the masks."""
    images, models = read_tables(spark, tables, "image_files", "picture_models")
    segmenters = {
        model: onnx_segmenter(get_latest_model(models, model)) for model in MODELS
    }
    return with_segmenters(decode_valid_images(images), segmenters).write(
        output_path(spark, "annotated")
    )


def mask_owner_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Build a label map as row spans, assigning each pixel to the smallest mask that covers it."""
    return build_label_map(read_table(spark, tables, "segment_masks"))


OWNER_SPANS_SQL = f"""
    SELECT image_id, model, y, min(x)::INT AS x0, (max(x) + 1)::INT AS x1, mask_id
    FROM (SELECT *,
                 x - row_number() OVER (PARTITION BY image_id, model, y, mask_id ORDER BY x) AS run
          FROM ({_OWNED_PIXELS_SQL}))
    GROUP BY image_id, model, y, mask_id, run"""


def mask_model_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Match each large-model mask to the light-model mask with the highest IoU.

    The result indicates whether the light model can replace the large one.
    """
    matches = find_best_matches(
        read_table(spark, tables, "segment_masks"), "large", "light"
    )
    return matches.withColumnRenamed("match_id", "light_mask_id")


BEST_MATCHES_SQL = f"""
    WITH pixels AS (
        SELECT *, count(*) OVER (PARTITION BY image_id, model, mask_id) AS size FROM ({_PIXELS_SQL})),
    best AS (
        SELECT image_id, a.mask_id, b.mask_id AS light_mask_id, count(*) AS shared,
               shared / (a.size + b.size - shared) AS overlap
        FROM pixels a JOIN pixels b USING (image_id, y, x)
        WHERE a.model = 'large' AND b.model = 'light'
        GROUP BY image_id, a.mask_id, b.mask_id, a.size, b.size
        QUALIFY row_number() OVER (
            PARTITION BY image_id, a.mask_id ORDER BY overlap DESC, light_mask_id) = 1)
    SELECT image_id, mask_id, light_mask_id, coalesce(shared, 0) AS shared_pixels,
           coalesce(overlap, 0) AS iou
    FROM (SELECT DISTINCT image_id, mask_id FROM segment_masks WHERE model = 'large')
    LEFT JOIN best USING (image_id, mask_id)"""
