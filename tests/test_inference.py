"""Tests for image inference and annotation, using a synthetic cascade and ONNX network."""

import base64
from collections import Counter

import numpy as np
import onnxruntime
import pytest
from pyspark.errors import StreamingQueryException

from quadrant.functions.pixels import (
    mask_to_spans,
    to_network_input,
    build_image_pyramid,
    to_grey,
)
from quadrant.functions.portions import ARROW_BATCH_BYTES, ARROW_BATCH_CONFIG_KEY
from quadrant.functions.stumps import DecisionStump, scan_with_stumps
from quadrant.operators.inference import run_cascade, run_network
from quadrant.operators.pictures import decode_valid_images
from quadrant.queries import faces, masks, requests
from quadrant.sources.picture_models import (
    read_model_file,
    get_latest_cascade,
    onnx_network,
)
from quadrant.sources.tables import read_table, read_tables, create_local_dataframe
from quadrant.streaming.picture_service import ImageService, load_latest_annotators
from tests.compare import assert_rows_equal, to_rows, run_sql
from tests.odd_rows import at, ppm
from tests.test_faces import group_windows_by_flood_fill
from tests.test_pictures import IMAGE_BYTES_BY_ID, read_ppm
from tests.test_streaming import deliver


def load_images(tables_dir: str) -> dict[int, np.ndarray]:
    files = to_rows(run_sql("SELECT image_id, content FROM image_files", tables_dir))
    return {
        image_id: image
        for image_id, content in files
        if (image := read_ppm(content)) is not None
    }


def load_latest_model_session(
    tables_dir: str, model: str
) -> onnxruntime.InferenceSession:
    latest_model_sql = (
        f"SELECT arg_max(content, model_id) FROM picture_models WHERE model = '{model}'"
    )
    return onnxruntime.InferenceSession(
        to_rows(run_sql(latest_model_sql, tables_dir))[0][0]
    )


def reference_network_detections(tables_dir: str) -> list[tuple]:
    session = load_latest_model_session(tables_dir, "network")
    detections = []
    for image_id, image in load_images(tables_dir).items():
        boxes = session.run(None, {"image": to_network_input(image)})[0][0, 0].astype(
            float
        )
        for det_id in np.flatnonzero(boxes[:, 2] >= 0.85):
            corners = (boxes[det_id, 3:] * (image.shape[1::-1] * 2)).astype(int)
            detections.append((image_id, det_id, boxes[det_id, 2], *corners))
    return detections


def reference_cascade_detections(spark, tables_dir: str) -> list[tuple]:
    cascade = get_latest_cascade(read_table(spark, tables_dir, "cascade_stumps"))()
    images = load_images(tables_dir).items()
    windows = [
        (image_id, *window)
        for image_id, image in images
        for window in cascade(to_grey(image)).tolist()
    ]
    return [group for group in group_windows_by_flood_fill(windows) if group[-1] > 5]


def reference_segmentation_masks(tables_dir: str, model: str) -> list[tuple]:
    session = load_latest_model_session(tables_dir, model)
    mask_rows = []
    for image_id, image in load_images(tables_dir).items():
        (mask_stack,) = session.run(
            None, {"image": np.float32(image.transpose(2, 0, 1)[None])}
        )
        draw_order = sorted(
            range(len(mask_stack)), key=lambda mask_id: -mask_stack[mask_id].sum()
        )
        label_map = np.full(image.shape[:2], -1)
        for mask_id in draw_order:
            label_map[mask_stack[mask_id]] = mask_id
        mask_rows += [
            (image_id, model, n, rank, (label_map == n).sum())
            for rank, n in enumerate(draw_order, 1)
        ]
    return mask_rows


def test_network_input_is_resized_converted_to_bgr_and_mean_centred():
    image = np.uint8([[[123, 177, 104], [223, 177, 4]]])
    blue, green, red = to_network_input(image, side=4)[0]
    assert (
        red.tolist() == [[0, 25, 75, 100]] * 4 == (-blue).tolist() and not green.any()
    )
    blob = to_network_input(image)
    assert (blob.shape, blob.dtype) == ((1, 3, 600, 600), np.float32)


def test_image_pyramid_downscales_by_fixed_factor_to_window_size():
    gradient = np.tile(np.arange(40) * 6, (30, 1))
    levels = list(build_image_pyramid(gradient, 24))
    assert [resized.shape for _, resized in levels] == [(30, 40), (27, 36), (24, 33)]
    for scale, resized in levels:
        centres = (np.arange(resized.shape[1]) + 0.5) * scale - 0.5
        assert np.abs(resized - 6 * centres).max() <= 0.5 + 1e-9
    assert not list(build_image_pyramid(gradient[:23], 24))


def test_cascade_matches_per_window_evaluation():
    grey = np.random.default_rng(0).integers(0, 256, (31, 38))
    stages = [
        [DecisionStump([(0, 0, 12, 24, 1), (12, 0, 12, 24, -1)], 5.0, 1.0, -1.0)],
        [
            DecisionStump([(3, 5, 2, 4, 2)], 28.0, -0.5, 0.25),
            DecisionStump([(23, 23, 1, 1, 1)], 1.5, 0.5, -0.5),
        ],
    ]

    def evaluate_stump(window: np.ndarray, stump: DecisionStump) -> float:
        feature_value = sum(
            weight * window[y : y + h, x : x + w].sum()
            for x, y, w, h, weight in stump.rects
        )
        return (
            stump.vote_below
            if feature_value < stump.threshold * window.std()
            else stump.vote_above
        )

    expected = [
        [round(value * scale) for value in (x, y, 24, 24)]
        for scale, level in build_image_pyramid(grey, 24)
        for y, x in np.ndindex(level.shape[0] - 23, level.shape[1] - 23)
        if all(
            sum(evaluate_stump(level[y : y + 24, x : x + 24], s) for s in stage) >= 0
            for stage in stages
        )
    ]
    assert len(expected) > 20 and scan_with_stumps(grey, stages).tolist() == expected


def test_mask_is_run_length_encoded_as_spans():
    mask = np.array([[1, 1, 0, 1], [0, 0, 0, 0], [0, 1, 1, 1]], bool)
    assert mask_to_spans(mask) == [(0, 0, 2), (0, 3, 4), (2, 1, 4)]


def test_latest_network_annotates_high_confidence_faces(spark, sample_tables, outputs):
    expected = reference_network_detections(sample_tables)
    assert_rows_equal(
        faces.annotate_faces_network_from_pixels(spark, sample_tables), expected
    )
    images = load_images(sample_tables)
    payloads = dict(to_rows(spark.read.parquet(f"{outputs}/*")))
    changed_ids = {
        n
        for n in images
        if (read_ppm(base64.b64decode(payloads[n])) != images[n]).any()
    }
    assert changed_ids and changed_ids == {face[0] for face in expected}


def test_latest_cascade_detections_match_reference(spark, sample_tables):
    expected = reference_cascade_detections(spark, sample_tables)
    assert expected
    assert_rows_equal(
        faces.annotate_faces_cascade_from_pixels(spark, sample_tables), expected
    )


def test_latest_segmenters_draw_masks_largest_first(spark, sample_tables):
    expected = reference_segmentation_masks(
        sample_tables, "large"
    ) + reference_segmentation_masks(sample_tables, "light")
    assert_rows_equal(
        masks.annotate_segments_from_pixels(spark, sample_tables), expected
    )


def test_missing_model_raises_error(spark, sample_tables):
    files_df, stumps_df = read_tables(
        spark, sample_tables, "image_files", "cascade_stumps"
    )
    with pytest.raises(Exception, match="no cascade has been saved"):
        run_cascade(
            decode_valid_images(files_df), get_latest_cascade(stumps_df.limit(0))
        ).collect()


def test_served_requests_report_model_detection_counts(spark, sample_tables):
    detections_by_option = {
        3: reference_cascade_detections(spark, sample_tables),
        4: reference_network_detections(sample_tables),
        5: reference_segmentation_masks(sample_tables, "large"),
        6: reference_segmentation_masks(sample_tables, "light"),
    }
    counts = Counter(
        (option, row[0])
        for option, rows in detections_by_option.items()
        for row in rows
    )
    request_options = run_sql(
        "SELECT request_id, menu_option FROM image_requests", sample_tables
    )
    options = dict(to_rows(request_options))
    served = requests.serve_image_requests_stream(spark, sample_tables).toArrow()
    routed = run_sql(requests.ROUTED_REQUESTS_SQL, sample_tables)
    assert_rows_equal(
        served.select([0, 1]), to_rows(routed.select(["request_id", "image_id"]))
    )
    saved_rows = [row for row in to_rows(served) if row[2] == "saved"]
    assert {options[row[0]] for row in saved_rows} == set(detections_by_option)
    assert all(
        n_found == counts[options[request_id], image_id]
        for request_id, image_id, *_, n_found in saved_rows
    )


def test_service_processes_requests_exactly_once_after_failure(
    spark, sample_tables, odd_tables, tmp_path
):
    cases = [
        ((None, "a.ppm", "x"), (2, "invalid_option", None)),
        ((2, "absent", "x"), (None, "external", None)),
        ((3, None, "x"), (None, "unknown_image", None)),
        ((3, "0.ppm", ""), (6, "undecodable", None)),
        ((3, "a.ppm", None), (2, "bad_name", None)),
        ((3, "d.ppm?x", "../same"), (5, "saved", "../same.jpg")),
        ((6, "d.ppm?x", "x.JPEG"), (5, "saved", "x.JPEG")),
        ((3, "d.ppm?x", "../same"), (5, "saved", "../same.jpg")),
    ]
    rows = [
        (n, at(n), *request, None, None, None) for n, (request, _) in enumerate(cases)
    ]
    files_df = read_table(spark, odd_tables, "image_files")
    model_dfs = read_tables(spark, sample_tables, "picture_models", "cascade_stumps")

    def process_requests(annotators: dict, request_rows: list[tuple]) -> ImageService:
        def create_service(spark, folder: str) -> ImageService:
            return ImageService(spark, folder, files_df, annotators)

        return deliver(spark, tmp_path, create_service, "image_requests", request_rows)

    with pytest.raises(StreamingQueryException, match="cascade"):
        process_requests({}, rows[:6])
    service = process_requests(load_latest_annotators(*model_dfs), rows[3:] * 2)
    assert_rows_equal(
        service.read().drop("n_found"),
        [(n, *expected) for n, (_, expected) in enumerate(cases)],
    )
    images = dict(to_rows(service.saved.read().select("request_id", "picture")))
    assert images[5] == images[7] == IMAGE_BYTES_BY_ID[5] != images[6]


@pytest.mark.usefixtures("setting")
def test_service_limits_arrow_batch_size(spark, odd_tables, tmp_path):
    batch_limits = []

    class RecordingService(ImageService):
        def write_batch(self, batch_df, batch_id: int) -> None:
            batch_limits.append(
                batch_df.sparkSession.conf.get(ARROW_BATCH_CONFIG_KEY, None)
            )
            super().write_batch(batch_df, batch_id)

    def create_service(spark, folder: str) -> ImageService:
        return RecordingService(
            spark, folder, read_table(spark, odd_tables, "image_files"), {}
        )

    spark.conf.unset(ARROW_BATCH_CONFIG_KEY)
    deliver(
        spark,
        tmp_path,
        create_service,
        "image_requests",
        [(1, at(1), 1, "url", "a", None, None, None)],
    )
    assert batch_limits == [str(ARROW_BATCH_BYTES)]


def encode_protobuf_message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs of small integers or bytes as a protobuf message."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def build_onnx_model(boxes: np.ndarray) -> bytes:
    """Build a serialized ONNX model that multiplies constant ``boxes`` by its input's maximum."""
    float_tensor_type = (
        2,
        encode_protobuf_message((1, encode_protobuf_message((1, 1)))),
    )
    graph = encode_protobuf_message(
        (1, encode_protobuf_message((1, b"blob"), (2, b"peak"), (4, b"ReduceMax"))),
        (
            1,
            encode_protobuf_message(
                (1, b"peak"), (1, b"boxes"), (2, b"found"), (4, b"Mul")
            ),
        ),
        (2, b"scaled boxes"),
        (
            5,
            encode_protobuf_message(
                *((1, dim) for dim in boxes.shape),
                (2, 1),
                (8, b"boxes"),
                (9, boxes.tobytes()),
            ),
        ),
        (11, encode_protobuf_message((1, b"blob"), float_tensor_type)),
        (12, encode_protobuf_message((1, b"found"), float_tensor_type)),
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
    )


def test_loads_network_from_onnx_file(spark, tmp_path):
    path = tmp_path / "network.onnx"
    path.write_bytes(
        build_onnx_model(np.float32([[0, 1, 0.5, 0.25, 0.25, 0.75, 1]]) / 4)
    )
    single_pixel_rows = [(5, ppm(1, 1, bytes([127, 177, 104])))]
    images_df = decode_valid_images(
        create_local_dataframe(
            spark, single_pixel_rows, "image_id bigint, content binary"
        )
    )
    detections_df = run_network(
        images_df, onnx_network(read_model_file(spark, str(path)))
    )
    assert_rows_equal(detections_df, [(5, 1, 1, 0, 1, 0.5, 0.25, 0.25, 0.75, 1)])
