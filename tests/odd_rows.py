"""Small synthetic test tables of edge-case rows, each with one hot key."""

import base64
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadrant.schemas import SKY, TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
START_TIME = datetime(2024, 3, 30, 23, 40, tzinfo=UTC)
SKY_CSV_HEADER = ",".join(SKY.columns)

WORDS = ["the"] * 8 + [
    *(
        "The",
        "it's",
        '"so"',
        "'\"",
        "a\\b",
        "caf\u00e9",
        "cafe\u0301",
        "\uffff",
        "\U0001f600",
    ),
    *("\ufeffmark", "no\u00a0break", "nul\0", "x\u0085y\u2028z", "\x1f"),
]
SEPARATORS = [" "] * 8 + ["  ", "\t", "\f", "\v", "\r", "\n", "\r\n"]


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def ppm(width: int, height: int, pixels: bytes) -> bytes:
    return b"P6\n%d %d\n255\n" % (width, height) + pixels


def make_csv_line(objid: int, measurement: str = "1.5", obj_type: str = "star") -> str:
    return ",".join(
        [str(objid), "1", "1", "1", *[measurement] * len(SKY.measurements), obj_type]
    )


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _shuffle_with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 40
    return rng.sample(rows, len(rows))


def _text(rng: random.Random) -> str:
    fragments = [
        rng.choice(pool)
        for _ in range(rng.randrange(9))
        for pool in (SEPARATORS, WORDS)
    ]
    return "".join(fragments[rng.randrange(2) : len(fragments) - rng.randrange(2)])


def _generate_sky_objects(rng: random.Random) -> list[tuple]:
    rows = []
    for objid in range(-2, 200):
        obj_type = rng.choice(
            ["galaxy", "star"] * 6 + [None, "GALAXY", "galaxy ", "unknown", ""]
        )
        latent_factor = rng.gauss(2 * (obj_type == "galaxy"), 1)
        values = [rng.gauss(latent_factor * (i % 4 - 1), 1) for i in range(19)] + [53.9]
        if objid % 5 == 0:
            values[rng.randrange(6)] = rng.choice(
                [None, NAN, INF, -INF, -9999.0, -9999.0, 0.0]
            )
        rows.append(
            (
                objid,
                rng.choice([1, 1, 2, 3]),
                objid % 6 + 1,
                objid % 7,
                *values,
                obj_type,
            )
        )
    return _shuffle_with_duplicates(rng, rows)


def _generate_sky_csv_lines(rng: random.Random) -> list[tuple]:
    def make_line() -> str:
        fields = [
            rng.randrange(190, 215),
            rng.randrange(3),
            1,
            rng.choice([7, 3_000_000_000]),
        ]
        fields += [round(rng.gauss(0, 2), 3) for _ in SKY.measurements]
        fields.append(
            rng.choice(["galaxy", "star", "", " star", '"star"', "star\r", "st\nar"])
        )
        if rng.random() < 0.5:
            edge_cases = [
                "",
                "NaN",
                "-9999",
                "-9.999e3",
                "+1E+2",
                " 1",
                "1.",
                ".5",
                "nan",
                "9" * 19,
            ]
            edge_cases.append("\N{ARABIC-INDIC DIGIT THREE}")
            fields[rng.randrange(8)] = rng.choice(edge_cases)
        line = ",".join(map(str, fields))
        return rng.choice(
            [line] * 9 + ["", SKY_CSV_HEADER, line[:40], line + ",", "\ufeff" + line]
        )

    files = {
        "a.csv": (70, 60),
        "b/c d.csv": (20, 0),
        "\u00f1%.csv": (20, 60),
        "only.csv": (0, 9),
    }
    files["long" * 100] = (3, 0)
    rows = [
        ("headless.csv", 4, "\ufeffx,,y", at(5)),
        ("headless.csv", 9, "1,,2.5", at(5)),
    ]
    for name, (n_lines, arrival) in files.items():
        line_numbers = sorted(rng.sample(range(2, n_lines + 6), n_lines))
        rows += [(name, 1, SKY_CSV_HEADER, at(arrival))] + [
            (name, n, make_line(), at(arrival)) for n in line_numbers
        ]
    return rng.sample(rows, len(rows))


def _generate_scored_objects(rng: random.Random) -> list[tuple]:
    scorers = {
        ("standard", "smooth"): lambda actual: rng.gauss(actual, 1)
        * 10.0 ** rng.choice([0, 0, 9]),
        ("standard", "_tied/.."): lambda actual: rng.choice(
            [0, -0.0, 0.5, actual, NAN, INF, None]
        ),
        ("standard", "Constant"): lambda actual: 0.5,
        ("", "invers\u00e9 + 100%"): lambda actual: rng.random() - actual,
    }
    rows = [
        (1, 1, "one class", "smooth", 1.0, 0.9, 1.0),
        (1, 1, "no stars", "m", 0.0, 0.1, 0.0),
    ]
    rows.append((1, 1, "unusable", "m", None, 0.1, 0.0))
    for objid in range(90):
        true_label = float(rng.random() < 0.5)
        for (scenario, model), scorer in rng.sample(list(scorers.items()), 3):
            score = scorer(true_label)
            actual = rng.choice([true_label] * 20 + [None, NAN, 2.0])
            prediction = rng.choice([float((score or 0) > 0.4)] * 20 + [None, 0.5])
            rows.append(
                (objid, min(objid % 6, 3), scenario, model, actual, score, prediction)
            )
    return _shuffle_with_duplicates(rng, rows)


def _generate_book_lines(rng: random.Random) -> list[tuple]:
    rows = [
        (rng.choice([1, 1, 2, 3]), line_no, _text(rng)) for line_no in range(2, 200)
    ]
    return [
        (1, 1, "\ufeffmark"),
        *rows,
        (4, 1, ""),
        (4, 2, " \t"),
        (5, 1, "long" * 3000),
    ]


def _generate_pair_lines(rng: random.Random) -> list[tuple]:
    counts = ["1"] * 6 + ["+5", "-7", "0", " 3 ", "\r4", "\n6", "9" * 15]
    counts += ["9" * 16, "5.0", "1e3", "1_0", "", "2\t2", "\u0663"]

    def make_line() -> str:
        word = rng.choice(
            [*WORDS, "", "new", "new ", " padded", "two\nlines", "in\rside"]
        )
        return word + rng.choice(["\t"] * 9 + [" ", "\t\t"]) + rng.choice(counts)

    directories = ["out/a", "out/a", "out/b", "../up", "_hidden", "\u00e9" * 200]
    file_names = ["part-10", "part-2", "Part-3"]
    return [
        (rng.choice(directories), rng.choice(file_names), n * 70, make_line())
        for n in range(250, 0, -1)
    ]


def _generate_image_files(rng: random.Random) -> list[tuple]:
    images = [ppm(40, 30, rng.randbytes(3600)) for _ in range(6)]
    contents = [
        *images[:4],
        images[4] + b"trailer",
        ppm(1, 1, b"\xff\n\0"),
        images[5][:-1],
    ]
    contents += [
        None,
        b"",
        b"<html>404</html>",
        ppm(0, 3, b""),
        ppm(99999, 99999, b"abc"),
    ]
    urls = [
        "a.ppm",
        "a.ppm",
        "a.ppm",
        "b.PPM",
        "c.jpg",
        "d.ppm?x",
        *(f"{n}.ppm" for n in range(6)),
    ]
    sizes = [
        (40, 30),
        (40, 30),
        (80, 60),
        (None, 30),
        (40, 30),
        (1, 1),
        *[(40, 30)] * 6,
    ]
    return [
        (image_id, url, at(min(image_id, 1)), *size, content)
        for image_id, (url, size, content) in enumerate(zip(urls, sizes, contents))
    ]


def _generate_image_requests(rng: random.Random) -> list[tuple]:
    encoded = base64.b64encode(rng.randbytes(100))
    column_choices = (
        [1, 2, 3, 4, 4, 4, 5, 6, 7, 0, None],
        ["a.ppm"] * 6 + ["A.ppm", "a.ppm ", "b.PPM", "c.jpg", "1.ppm", "2.ppm", None],
        ["out", "out.JPG", "out.jpeg", "out.jpg ", "out.jpg\n", "../up", "", None],
        [200] * 6 + [500, None],
        [5, 5, 70, 900, 599_999, 600_000, None],
        [encoded] * 4
        + [
            base64.encodebytes(encoded),
            encoded[:-1],
            b"QQ==QQ==",
            b"\xff\xfe",
            b" \n",
            b"",
            None,
        ],
    )
    return _shuffle_with_duplicates(
        rng, [(n, at(n), *map(rng.choice, column_choices)) for n in range(150)]
    )


def _generate_face_candidates(rng: random.Random) -> list[tuple]:
    rows = []
    for det_id in range(700):
        x, y = (rng.randrange(-2, 16) / 16 for _ in range(2))
        sizes = [0.25, 0.25, 0.3, 0.5, 0.03, 0, -0.2]
        box = [x, y, x + rng.choice(sizes), y + rng.choice(sizes)]
        if det_id % 40 == 39:
            box[rng.randrange(4)] = rng.choice([NAN, INF, -10.0, 10.5])
        confidence = rng.choice(
            [0.85, 0.9, 0.9, rng.random(), rng.random()] * 5 + [0.01, NAN, INF]
        )
        image_id = rng.choice([0] * 16 + [2, 3, 4, 7, 99])
        rows.append((image_id, det_id, rng.choice([1] * 18 + [0, 2]), confidence, *box))
    return _shuffle_with_duplicates(rng, rows)


def _generate_cascade_windows(rng: random.Random) -> list[tuple]:
    rows = [(1, x, 0, 10, 10) for x in range(0, 60, 2)]
    rows += [(99, 2**31 - 1000 + n, -5, 900, 2**30) for n in range(7)] + [
        (99, 2**31 - 1, 0, 9, 9)
    ]
    for _ in range(45):
        image_id = rng.choice([0, 0, 0, 2, 4, 7])
        size = rng.choice([4, 9, 10, 14, 22])
        base_window = (
            rng.randrange(-5, 35),
            rng.randrange(-5, 25),
            size,
            size * 3 // 4,
        )
        for _ in range(rng.randrange(1, 12)):
            rows.append(
                (image_id, *(value + rng.randint(-1, 1) for value in base_window))
            )
    return _shuffle_with_duplicates(rng, [*rows, (5, 0, 0, 0, 5), (5, 3, 3, -2, -2)])


def _generate_segment_masks(rng: random.Random) -> list[tuple]:
    def make_spans() -> list:
        left = rng.randrange(-4, 38)
        top = rng.randrange(-2, 29)
        width = rng.randrange(1, 20)
        rows = range(top, top + rng.randrange(8))
        spans = [(y, left + rng.randrange(2), left + width) for y in rows]
        edge_cases = [
            (top, left + 1, left + width + 3),
            (top, 50, 52),
            (top, 9, 2),
            (None, 0, 5),
            None,
        ]
        return spans + rng.sample([*edge_cases, (1, None, 5)], rng.choice([0, 0, 2]))

    rows = []
    for mask_id in range(60):
        image_id = rng.choice([0, 0, 0, 2, 4, 7, 99])
        mask = make_spans()
        rows.append((image_id, "large", mask_id, rng.randrange(-1, 9), mask))
        for variant_index in range(rng.randrange(3)):
            variant = rng.choice([mask, mask[1:], mask[:-2], make_spans()])
            rows.append(
                (
                    image_id,
                    "light",
                    2 * mask_id + variant_index,
                    rng.randrange(9),
                    variant,
                )
            )
    return _shuffle_with_duplicates(
        rng, [*rows, (1, "large", 0, 5, []), (3, "Large", 0, 1, [(0, 0, 1)])]
    )


def _generate_readings(
    rng: random.Random, series: list[tuple], up_values: list, down_values: list
) -> list[tuple]:
    """Generate ``(ts, *series, value, received_at)`` rows with up/down runs, in arrival order."""
    rows = []
    event_times = dict.fromkeys(series, 0.0)
    is_up = dict.fromkeys(series, False)
    for key in rng.choices(series, k=600):
        event_times[key] += rng.choice(
            [30, 30, 30, 60, 60, 10, 0, 29.999999, 0.000001, 300]
        )
        is_up[key] ^= rng.random() < 0.25
        delay = rng.choice([0] * 10 + [45, 400, 600, 600.000001, 5400, -900])
        value = rng.choice(up_values if is_up[key] else down_values)
        rows.append((at(event_times[key]), *key, value, at(event_times[key] + delay)))
    return sorted(_shuffle_with_duplicates(rng, rows), key=lambda row: row[-1])


def _generate_up_samples(rng: random.Random) -> list[tuple]:
    series = [("services", "a")] * 4 + [
        ("services", "b"),
        ("services", ""),
        ("Services", "a"),
    ]
    return _generate_readings(
        rng, series, [1.0] * 6 + [2.0, None, NAN], [0.0] * 6 + [0.5, -INF, NAN]
    )


def _generate_health_checks(rng: random.Random) -> list[tuple]:
    servers = [("web", "s1")] * 3 + [
        ("web", "s2"),
        ("web", "s3"),
        ("db", "s1"),
        ("db", "s2"),
    ]
    return _generate_readings(rng, servers, [True] * 9 + [None], [False] * 9 + [None])


def _generate_events(rng: random.Random) -> list[tuple]:
    timestamps = [
        None,
        *(at(second).replace(tzinfo=None) for second in (0, 0.000001, 5, 7200)),
    ]
    event_types = ["click"] * 4 + ["Click", "view", "", None]
    rows = [
        (rng.randrange(12), rng.choice(timestamps), rng.choice(event_types))
        for _ in range(150)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _generate_documents(rng: random.Random) -> list[tuple]:
    texts = [
        None,
        "",
        "\n",
        "\r\n\r",
        "a\r\n\r\nb\n",
        "a\n\n",
        *(_text(rng) for _ in range(40)),
    ]
    return list(enumerate(texts))


EDGE_CASE_ROWS = {
    "sky_objects": _generate_sky_objects(random.Random(1)),
    "sky_csv_lines": _generate_sky_csv_lines(random.Random(2)),
    "scored_objects": _generate_scored_objects(random.Random(3)),
    "book_lines": _generate_book_lines(random.Random(4)),
    "pair_lines": _generate_pair_lines(random.Random(5)),
    "image_files": _generate_image_files(random.Random(6)),
    "image_requests": _generate_image_requests(random.Random(7)),
    "face_candidates": _generate_face_candidates(random.Random(8)),
    "cascade_windows": _generate_cascade_windows(random.Random(9)),
    "segment_masks": _generate_segment_masks(random.Random(10)),
    "up_samples": _generate_up_samples(random.Random(11)),
    "health_checks": _generate_health_checks(random.Random(12)),
    "events": _generate_events(random.Random(13)),
    "documents": _generate_documents(random.Random(14)),
}
