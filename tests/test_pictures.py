"""Scoring and painting, against versions that go pixel by pixel."""

import base64
import hashlib
import itertools
import math
import re
from functools import partial

import numpy as np
import pytest

from quadrant.operators.detections import filter_confident_faces
from quadrant.operators.masks import MODELS, build_label_map, visible_spans
from quadrant.operators.painting import GREEN, RED, frame_boxes, tint_masks
from quadrant.operators.pictures import Scorer, decode_valid_images, score_images
from quadrant.plans import annotation
from quadrant.plans.requests import dispatch_requests, save_responses
from quadrant.queries.faces import draw_face_boxes
from quadrant.queries.pictures import score_images_batch
from quadrant.sources.tables import read_table, create_local_dataframe
from tests.compare import assert_rows_equal, to_rows
from tests.odd_rows import EDGE_CASE_ROWS

IMAGE_BYTES_BY_ID = {row[0]: row[-1] for row in EDGE_CASE_ROWS["image_files"]}


def read_ppm(content: bytes | None) -> np.ndarray | None:
    if header := re.match(rb"P6\n(\d+) (\d+)\n255\n", content or b""):
        shape = (int(header[2]), int(header[1]), 3)
        if 0 < math.prod(shape) <= len(content) - header.end():
            return np.frombuffer(
                content, np.uint8, math.prod(shape), header.end()
            ).reshape(shape)
    return None


DECODED_IMAGES = {
    n: picture
    for n, data in IMAGE_BYTES_BY_ID.items()
    if (picture := read_ppm(data)) is not None
}


@pytest.fixture
def files(spark, odd_tables):
    return read_table(spark, odd_tables, "image_files")


def draw_bounding_boxes(
    picture: np.ndarray, boxes: list, colour: tuple
) -> tuple[np.ndarray, int]:
    frame = np.zeros(picture.shape[:2], bool)
    for (y, x), (x0, y0, x1, y1) in itertools.product(np.ndindex(frame.shape), boxes):
        is_inner = x0 + 2 <= x <= x1 - 2 and y0 + 2 <= y <= y1 - 2
        frame[y, x] |= x0 <= x <= x1 and y0 <= y <= y1 and not is_inner
    return np.where(frame[..., None], np.uint8(colour), picture), int(frame.sum())


def test_pixel_statistics(spark, odd_tables):
    expected = [
        (n, False, *[None] * 5)
        for n in IMAGE_BYTES_BY_ID.keys() - DECODED_IMAGES.keys()
    ]
    for image_id, picture in DECODED_IMAGES.items():
        red, green, blue = picture.astype(int).transpose(2, 0, 1)
        grey = (299 * red + 587 * green + 114 * blue + 500) // 1000
        edges = sum(
            abs(a - b) for line in (*grey, *grey.T) for a, b in itertools.pairwise(line)
        )
        colour = (blue.mean() - 104, green.mean() - 177, red.mean() - 123)
        expected.append((image_id, True, grey.mean(), edges, *colour))
    assert_rows_equal(score_images_batch(spark, odd_tables), expected)


def test_a_header_of_any_length_is_read(spark):
    content = b"P6\n" + b"0" * 300 + b"1 1\n255\n\xff\n\x00"
    padded = create_local_dataframe(
        spark, [(1, content)], "image_id bigint, content binary"
    )
    assert_rows_equal(
        decode_valid_images(padded).select("width", "pixels"), [(1, b"\xff\n\x00")]
    )


def test_a_scorer_is_chosen_by_name_and_loaded_once_per_task(files):
    def load():
        calls = itertools.count(1)
        return lambda picture: {"call": next(calls)}

    scored = score_images(
        files.coalesce(1), "counting", {"counting": Scorer("call int", load)}
    )
    assert_rows_equal(
        scored.where("decoded").select("call"),
        [[n + 1] for n in range(len(DECODED_IMAGES))],
    )
    with pytest.raises(ValueError, match="unknown scorer"):
        score_images(files, "counting")


@pytest.mark.usefixtures("tiny_pieces")
def test_confident_boxes_are_drawn_at_the_decoded_size(spark, odd_tables, outputs):
    candidates = read_table(spark, odd_tables, "face_candidates")
    confident = {
        row
        for row in to_rows(candidates)
        if row[2] == 1
        and 0.85 <= row[3] < math.inf
        and all(abs(edge) <= 10 for edge in row[4:])
    }
    report = draw_face_boxes(spark, odd_tables)
    written = dict(
        to_rows(spark.read.parquet(f"{outputs}/*").select("image_id", "content"))
    )

    expected = []
    for image_id, picture in DECODED_IMAGES.items():
        scale = picture.shape[1::-1] * 2
        own = [row[4:] for row in confident if row[0] == image_id]
        boxes = [np.multiply(box, scale).astype(int).tolist() for box in own]
        drawn, n_painted = draw_bounding_boxes(picture, boxes, RED)
        assert np.array_equal(read_ppm(written[image_id]), drawn)
        expected.append(
            (image_id, len(boxes), n_painted, hashlib.md5(drawn).hexdigest())
        )
    assert_rows_equal(report, expected)


@pytest.mark.parametrize(
    ("job", "table", "colour"),
    [
        (annotation.annotate_network_faces, "face_candidates", RED),
        (annotation.annotate_cascade_faces, "cascade_windows", GREEN),
    ],
)
def test_faces_are_framed_and_other_pictures_pass_unchanged(
    spark, odd_tables, files, tmp_path, job, table, colour
):
    faces = job(
        read_table(spark, odd_tables, table), files, f"{tmp_path}/out"
    ).collect()
    payloads = dict(to_rows(spark.read.parquet(f"{tmp_path}/out")))
    assert payloads.keys() == DECODED_IMAGES.keys()
    for image_id, payload in payloads.items():
        content = base64.b64decode(payload, validate=True)
        boxes = [(f.px0, f.py0, f.px1, f.py1) for f in faces if f.image_id == image_id]
        assert np.array_equal(
            read_ppm(content),
            draw_bounding_boxes(DECODED_IMAGES[image_id], boxes, colour)[0],
        )
        assert boxes or content == IMAGE_BYTES_BY_ID[image_id]


def test_each_mask_tints_its_own_pixels_in_one_colour(
    spark, odd_tables, files, tmp_path
):
    masks = read_table(spark, odd_tables, "segment_masks")
    annotation.annotate_segments(masks, files, f"{tmp_path}/out")
    spans = build_label_map(masks).collect()
    written = to_rows(spark.read.parquet(f"{tmp_path}/out"))
    assert {row[:2] for row in written} >= set(
        itertools.product(DECODED_IMAGES, ["large", "light"])
    )

    for image_id, model, payload in written:
        picture = DECODED_IMAGES[image_id]
        tinted = read_ppm(base64.b64decode(payload))
        owner = np.full(picture.shape[:2], -1)
        for span in spans:
            if span[:2] == (image_id, model) and 0 <= span.y < len(owner):
                owner[span.y, max(span.x0, 0) : max(span.x1, 0)] = span.mask_id
        assert np.array_equal(tinted[owner < 0], picture[owner < 0])
        for mask_id in set(owner.ravel()) - {-1}:
            added = (100 * tinted.astype(int) - 65 * picture.astype(int))[
                owner == mask_id
            ]
            assert np.ptp(added, axis=0).max() <= 100
            assert -50 <= added.min() and added.max() <= 35 * 255 + 50


@pytest.mark.usefixtures("tiny_pieces")
def test_crowded_pictures_are_painted_like_ordinary_ones(spark, odd_tables, files):
    boxes = filter_confident_faces(
        read_table(spark, odd_tables, "face_candidates")
    ).where("det_id < 60")
    visible = visible_spans(read_table(spark, odd_tables, "segment_masks"))
    for paint in (
        partial(frame_boxes, decode_valid_images(files), boxes, RED, relative=True),
        partial(tint_masks, decode_valid_images(files), visible, MODELS),
    ):
        assert_rows_equal(paint(max_list=1), to_rows(paint()))


def test_requests_are_queued_by_handler_or_set_aside(
    spark, odd_tables, files, tmp_path
):
    requests = read_table(spark, odd_tables, "image_requests")
    routed = dispatch_requests(requests, files, f"{tmp_path}/out")
    queue = spark.read.parquet(f"{tmp_path}/out/outcome=queued/handler=network")
    expected = routed.where("outcome = 'queued' AND handler = 'network'").select(
        *queue.columns
    )
    assert_rows_equal(queue, to_rows(expected))
    assert len(list(tmp_path.glob("out/outcome=*"))) == 4


def test_answers_are_stored_as_pictures_or_error_texts(spark, odd_tables, tmp_path):
    save_responses(read_table(spark, odd_tables, "image_requests"), f"{tmp_path}/out")
    requests = {row[0]: row for row in EDGE_CASE_ROWS["image_requests"]}
    answers = spark.read.parquet(f"{tmp_path}/out").collect()
    assert {"saved", "server_error"} <= {answer.outcome for answer in answers}
    for answer in answers:
        _, _, option, *_, payload = requests[answer.request_id]
        if answer.outcome == "saved":
            assert answer.picture == (
                payload if option <= 2 else base64.b64decode(payload)
            )
        if answer.outcome == "server_error" and payload is not None:
            assert answer.error_text == payload.decode(errors="replace")
