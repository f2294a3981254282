"""Image handler requests: routing, validation, response parsing and statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.functions.payloads import decode_payload
from quadrant.operators.ordering import OrderedGroups, running_sum, total
from quadrant.operators.pictures import with_decodable_flag
from quadrant.operators.skew import lookup_join, deduplicate_by_key
from quadrant.sources.workspace import checkpointed

# The handler for each menu option. Stock handlers return raw bytes; the others return base64.
HANDLERS = {
    1: "stock_a",
    2: "stock_b",
    3: "cascade",
    4: "network",
    5: "segment_large",
    6: "segment_light",
}
RAW_RESPONSE_OPTIONS = (1, 2)
STATUS_OK = 200
TIMEOUT_MS = 600_000


def route_requests(requests_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Resolve each request's ``handler``, ``image_id`` and ``outcome``.

    The outcome is "queued" or the reason the request was rejected.
    """
    joined_df = _join_latest_image(
        requests_df.select("request_id", "menu_option", "image_url"),
        files_df,
        has_content=F.length("content") > 0,
    )
    handler_map = F.map_from_arrays(
        F.lit(list(HANDLERS)), F.lit(list(HANDLERS.values()))
    )
    outcome = (
        F.when(F.isnull("handler"), "invalid_option")
        .when(F.isnull("image_id"), "unknown_image")
        .when(F.col("has_content"), "queued")
        .otherwise("no_content")
    )
    routed_df = joined_df.withColumn("handler", handler_map[F.col("menu_option")])
    return routed_df.select(
        "request_id", "handler", "image_id", outcome.alias("outcome")
    )


def validate_requests(requests_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Check whether each request can be served locally.

    Returns ``request_id, menu_option, image_id, outcome, file_name``. The outcome is "saved" or a
    rejection reason, and ``file_name`` is only set for saved requests.
    """
    joined_df = _join_latest_image(
        requests_df.select("request_id", "menu_option", "image_url", "output_name"),
        with_decodable_flag(files_df, "url", "fetched_at"),
        is_decodable=F.col("is_decodable"),
    )
    option = F.col("menu_option")
    output_name = F.col("output_name")
    outcome = (
        F.when(option.isNull() | ~option.isin(*HANDLERS), "invalid_option")
        .when(option.isin(*RAW_RESPONSE_OPTIONS), "external")
        .when(F.isnull("image_id"), "unknown_image")
        .when(~F.col("is_decodable"), "undecodable")
        .when(output_name.isNull() | (output_name == ""), "bad_name")
        .otherwise("saved")
    )
    file_name = F.when(outcome == "saved", _ensure_jpeg_extension(output_name)).alias(
        "file_name"
    )
    return joined_df.select(
        "request_id", option, "image_id", outcome.alias("outcome"), file_name
    )


def parse_responses(requests_df: DataFrame) -> DataFrame:
    """Parse each handler response into an ``outcome``.

    Saved responses include ``file_name`` and ``picture``; server errors include ``error_text``.
    """
    is_raw = F.col("menu_option").isin(*RAW_RESPONSE_OPTIONS)
    is_ok = F.col("status_code").eqNullSafe(STATUS_OK)
    output_name = F.col("output_name")
    payload = F.col("payload")
    calls_df = _filter_handler_calls(requests_df).select(
        "request_id", "menu_option", output_name, "status_code", payload
    )
    image_bytes = F.when(is_raw, payload).when(is_ok, decode_payload(payload))
    responses_df = deduplicate_by_key(calls_df, "request_id").withColumn(
        "picture", image_bytes
    )
    outcome = (
        F.when(~is_ok, "server_error")
        .when(output_name.isNull() | (output_name == ""), "bad_name")
        .when(F.length("picture") > 0, "saved")
        .otherwise("bad_payload")
    )
    is_saved = F.col("outcome") == "saved"
    file_name = F.when(is_raw, output_name).otherwise(
        _ensure_jpeg_extension(output_name)
    )
    return responses_df.withColumn("outcome", outcome).select(
        "request_id",
        "outcome",
        F.when(is_saved, file_name).alias("file_name"),
        F.when(is_saved, F.col("picture")).alias("picture"),
        F.when(~is_ok, F.make_valid_utf8(payload.cast("string"))).alias("error_text"),
    )


def outcomes_by_size(requests_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Aggregate calls, successes, timeouts and median and max latency by handler and image size.

    The exact median is derived from cumulative counts over the distinct durations, which avoids
    collecting all of a group's durations in one task.
    """
    group_cols = ["menu_option", "n_pixels"]
    calls_df = _join_latest_image(
        _filter_handler_calls(requests_df).drop(
            "requested_at", "output_name", "payload"
        ),
        files_df,
        n_pixels=F.expr("bigint(width) * height"),
    )
    is_ok = F.col("status_code") == STATUS_OK
    histogram_df = calls_df.groupBy(
        *group_cols, F.when(is_ok, F.col("duration_ms")).alias("ms")
    ).agg(
        F.count("*").alias("n_requests"),
        F.count_if(is_ok).alias("n_ok"),
        F.count_if(F.col("duration_ms") >= TIMEOUT_MS).alias("n_timeouts"),
    )
    timed_count = F.expr("if(ms IS NULL, 0, n_ok)")
    ranked = OrderedGroups.of(checkpointed(histogram_df), group_cols, ["ms"])
    ranked = ranked.scan(
        n_reached=running_sum(timed_count), n_timed=total(timed_count)
    ).rows()
    return ranked.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ("n_requests", "n_ok", "n_timeouts")),
        F.expr("min(if(2 * n_reached >= n_timed, ms, NULL))").alias("median_ms"),
        F.max("ms").alias("max_ms"),
    )


def _ensure_jpeg_extension(name: Column) -> Column:
    return F.when(name.rlike(r"(?i)\.jpe?g\z"), name).otherwise(
        F.concat(name, F.lit(".jpg"))
    )


def _filter_handler_calls(requests_df: DataFrame) -> DataFrame:
    return requests_df.where(F.col("menu_option").isin(*HANDLERS))


def _join_latest_image(
    requests_df: DataFrame, files_df: DataFrame, **extra_cols: Column
) -> DataFrame:
    """Join distinct requests to their URL's latest fetch, adding ``image_id`` and ``extra_cols``."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    fetch_struct = F.struct("fetched_at", "image_id", *aliased_cols)
    # Project first to keep the image bytes out of the sort that this aggregation requires.
    fetches_df = files_df.select(
        F.col("url").alias("image_url"), fetch_struct.alias("fetch")
    )
    latest_df = fetches_df.groupBy("image_url").agg(F.max("fetch").alias("fetch"))
    return lookup_join(
        requests_df.distinct(),
        latest_df.select("image_url", "fetch.*"),
        "image_url",
        spread_by=["request_id"],
        how="left",
        like=requests_df,
    )
