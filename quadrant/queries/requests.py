"""Queries over the image-processing requests in ``image_requests``."""

from pyspark.sql import DataFrame, SparkSession

from quadrant.operators.requests import outcomes_by_size
from quadrant.plans.requests import dispatch_requests, save_responses
from quadrant.sources.tables import read_table, read_tables, stream_table
from quadrant.sources.workspace import output_path
from quadrant.streaming.picture_service import ImageService, load_latest_annotators

_REQUESTS_WITH_IMAGES_SQL = """
    (SELECT DISTINCT * FROM image_requests) LEFT JOIN (
        SELECT * FROM image_files
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, image_id DESC) = 1
    ) ON url = image_url"""


def route_image_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each request, look up its image and queue it for the requested handler."""
    requests, images = read_tables(spark, tables, "image_requests", "image_files")
    return dispatch_requests(requests, images, output_path(spark, "queues"))


ROUTED_REQUESTS_SQL = f"""
    SELECT request_id,
           CASE menu_option WHEN 1 THEN 'stock_a' WHEN 2 THEN 'stock_b' WHEN 3 THEN 'cascade'
                            WHEN 4 THEN 'network' WHEN 5 THEN 'segment_large'
                            WHEN 6 THEN 'segment_light' END AS handler,
           image_id,
           CASE WHEN handler IS NULL THEN 'invalid_option'
                WHEN image_id IS NULL THEN 'unknown_image'
                WHEN octet_length(content) > 0 THEN 'queued' ELSE 'no_content' END AS outcome
    FROM {_REQUESTS_WITH_IMAGES_SQL}"""


def save_image_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each response, decode its base64 payload and save it under the requested name."""
    return save_responses(
        read_table(spark, tables, "image_requests"), output_path(spark, "answers")
    )


SAVED_RESPONSES_SQL = r"""
    WITH texts AS (
        SELECT DISTINCT *, regexp_replace(try(decode(payload)), '[ \t\r\n]', '', 'g') AS text
        FROM image_requests WHERE menu_option BETWEEN 1 AND 6),
    answers AS (
        SELECT *,
               CASE WHEN menu_option <= 2 THEN payload
                    WHEN length(text) % 4 = 0 AND regexp_full_match(text, '[A-Za-z0-9+/]*={0,2}')
                        THEN from_base64(text) END AS picture,
               CASE WHEN status_code IS DISTINCT FROM 200 THEN 'server_error'
                    WHEN coalesce(output_name, '') = '' THEN 'bad_name'
                    WHEN octet_length(picture) > 0 THEN 'saved' ELSE 'bad_payload' END AS outcome,
               menu_option <= 2 OR regexp_matches(output_name, '[.][jJ][pP][eE]?[gG]$')
                   AS keeps_name
        FROM texts)
    SELECT request_id, outcome,
           if(outcome = 'saved', output_name || if(keeps_name, '', '.jpg'), NULL) AS file_name,
           if(outcome = 'saved', octet_length(picture), NULL) AS n_bytes,
           if(outcome = 'saved', md5(picture), NULL) AS checksum
    FROM answers"""


def serve_image_requests_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run the requested model for each incoming request and write the annotated image."""
    annotators = load_latest_annotators(
        *read_tables(spark, tables, "picture_models", "cascade_stumps")
    )
    images = read_table(spark, tables, "image_files")
    service = ImageService(spark, output_path(spark, "service"), images, annotators)
    service.catch_up(stream_table(spark, tables, "image_requests"))
    return service.read()


def function_outcomes_by_size(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate request outcomes and latency by handler and image size."""
    return outcomes_by_size(
        *read_tables(spark, tables, "image_requests", "image_files")
    )


OUTCOMES_BY_SIZE_SQL = f"""
    SELECT menu_option, width::BIGINT * height AS n_pixels, count(*) AS n_requests,
           count(*) FILTER (status_code = 200) AS n_ok,
           count(*) FILTER (duration_ms >= 600000) AS n_timeouts,
           quantile_disc(duration_ms, 0.5) FILTER (status_code = 200) AS median_ms,
           max(duration_ms) FILTER (status_code = 200) AS max_ms
    FROM {_REQUESTS_WITH_IMAGES_SQL} WHERE menu_option BETWEEN 1 AND 6 GROUP BY ALL"""
