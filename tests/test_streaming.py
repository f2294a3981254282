"""Streaming jobs that are stopped between arrivals and crash in the middle of a batch."""

import os
import time
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quadrant.queries import deliveries, evaluation, faces, health, hits, scrapes, words
from quadrant.schemas import TABLE_SCHEMAS
from quadrant.session import SHUFFLE_PARTITIONS
from quadrant.sources.tables import (
    BATCH_BYTES_SETTING,
    read_table,
    create_local_dataframe,
    stream_table,
)
from quadrant.sources.text import stream_lines
from quadrant.sources.versioned import VersionedTable
from quadrant.streaming.alerts import AlertStream
from quadrant.streaming.counters import ConfusionCounter, HitCounter, WordCounter
from quadrant.streaming.deliveries import DeliveryClassifier, DeliveryIngest
from quadrant.streaming.detections import DetectionStream
from quadrant.streaming.grid import GridStream
from quadrant.streaming.health import HealthStream
from quadrant.streaming.job import StreamJob
from quadrant.streaming.settling import OutOfOrderError
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.odd_rows import SKY_CSV_HEADER, EDGE_CASE_ROWS, at, make_csv_line


def deliver(
    spark, folder: Path, job_type: Callable, table: str, rows: list[tuple]
) -> StreamJob:
    """Add rows to the inbox, and let a newly started job catch up."""
    arrival = create_local_dataframe(spark, rows, TABLE_SCHEMAS[table]).coalesce(1)
    arrival.write.mode("append").parquet(f"{folder}/{table}.parquet")
    job = job_type(spark, f"{folder}/job")
    job.catch_up(stream_table(spark, str(folder), table))
    return job


@pytest.mark.parametrize(
    ("job_type", "table", "sql"),
    [
        (HitCounter, "events", hits.HIT_COUNTS_SQL),
        (WordCounter, "book_lines", words.TOKEN_COUNTS_SQL),
        (ConfusionCounter, "scored_objects", evaluation.CONFUSION_MATRICES_SQL),
        (DeliveryIngest, "sky_csv_lines", deliveries.RUN_COUNTS_SQL),
        (DetectionStream, "face_candidates", faces.PIXEL_BOXES_SQL),
        (GridStream, "up_samples", scrapes.ON_TIME_GRID_SQL),
        (AlertStream, "up_samples", scrapes.ON_TIME_ALERTS_SQL),
        (HealthStream, "health_checks", health.CURRENT_STATES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stops_and_a_crash_change_nothing(
    spark, odd_tables, tmp_path, monkeypatch, job_type, table, sql
):
    if job_type is DetectionStream:
        job_type = partial(job_type, sizes=read_table(spark, odd_tables, "image_files"))
    arrive = partial(deliver, spark, tmp_path, job_type, table)
    rows = EDGE_CASE_ROWS[table]
    third = len(EDGE_CASE_ROWS[table]) // 3
    write = VersionedTable.write

    def write_and_crash(*arguments):
        write(*arguments)
        raise OSError("simulated crash")

    arrive(rows[:third])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(VersionedTable, "write", write_and_crash)
        arrive(rows[third : 2 * third])
    job = arrive(rows[2 * third :])
    job.close()
    assert_matches_sql(job.read(), sql, odd_tables)


@pytest.mark.usefixtures("setting")
def test_state_on_one_machine_has_a_partition_per_core_by_default(spark, tmp_path):
    spark.conf.unset(SHUFFLE_PARTITIONS)
    deliver(spark, tmp_path, HitCounter, "events", EDGE_CASE_ROWS["events"])
    partitions = list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))
    assert len(partitions) == spark.sparkContext.defaultParallelism
    assert spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    assert list(partitions[0].glob("*.changelog"))


def test_a_backlog_is_drained_in_bounded_batches_whatever_the_files_dates(
    spark, setting, tmp_path
):
    setting(BATCH_BYTES_SETTING, "5")
    (tmp_path / "inbox").mkdir()
    for ages in ([0], [9, 4000]):
        for days in ages:
            (tmp_path / f"inbox/{days}").write_text("word")
            os.utime(tmp_path / f"inbox/{days}", (time.time() - days * 86_400,) * 2)
        job = WordCounter(spark, f"{tmp_path}/job")
        job.catch_up(stream_lines(spark, f"{tmp_path}/inbox"))
    assert_rows_equal(job.read(), [("word", 3)])
    assert len(list(tmp_path.glob("job/counts/commits/[0-9]"))) == 3


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (scrapes.sample_grid_stream, "up_samples", scrapes.ON_TIME_GRID_SQL),
        (scrapes.instance_down_alerts_stream, "up_samples", scrapes.ON_TIME_ALERTS_SQL),
        (health.server_health_stream, "health_checks", health.CURRENT_STATES_SQL),
    ],
    ids=["grid", "alerts", "health"],
)
def test_a_table_split_by_series_is_replayed_in_order(
    spark, setting, odd_tables, tmp_path, outputs, query, table, sql
):
    rows = read_table(spark, odd_tables, table)
    rows.repartitionByRange(3, rows.columns[2]).write.parquet(
        f"{tmp_path}/{table}.parquet"
    )
    size = sum(path.stat().st_size for path in tmp_path.glob(f"{table}.parquet/*"))
    setting(BATCH_BYTES_SETTING, str(size * 2 // 5))
    assert_matches_sql(query(spark, str(tmp_path)), sql, odd_tables)
    assert len(list(outputs.glob("*/checkpoint/sources/0/[0-9]"))) == 3


def test_an_interrupted_replay_goes_on_where_it_stopped(
    spark, setting, odd_tables, tmp_path
):
    class Stopping(GridStream):
        def apply_settled(self, rows, version):
            raise OSError("simulated stop")

    table = f"{odd_tables}/up_samples.parquet"
    setting(BATCH_BYTES_SETTING, str(os.path.getsize(table) * 2 // 3))
    with pytest.raises(StreamingQueryException, match="simulated"):
        Stopping(spark, tmp_path).replay(table)
    job = GridStream(spark, tmp_path)
    job.replay(table)
    assert_matches_sql(job.read(), scrapes.ON_TIME_GRID_SQL, odd_tables)


def test_files_out_of_order_fail_instead_of_losing_rows(spark, tmp_path):
    def arrive(ts: int, received: int) -> StreamJob:
        sample = (at(ts), "services", "a", 0, at(received))
        return deliver(spark, tmp_path, AlertStream, "up_samples", [sample])

    arrive(5000, 5000)
    arrive(0, 4000)
    with pytest.raises(
        StreamingQueryException, match=f"{OutOfOrderError.__name__}: 1 rows"
    ):
        arrive(0, 0)


def test_a_pending_alert_survives_a_stop_then_fires_and_resolves(spark, tmp_path):
    def arrive(*samples: tuple) -> StreamJob:
        rows = [
            (at(ts), "services", "a", up, at(received)) for ts, up, received in samples
        ]
        return deliver(spark, tmp_path, AlertStream, "up_samples", rows)

    assert arrive((0, 0, 0), (700, 0, 700)).read().isEmpty()
    fired = arrive((300, 0, 900), (200, 1, 900), (1000, 1, 1000))
    assert_rows_equal(fired.read(), [("a", at(0), at(300), None)])
    assert_rows_equal(arrive((2000, 1, 2000)).read(), [("a", at(0), at(300), at(1000))])


def test_a_failure_run_survives_a_stop_and_a_closed_job_stays_closed(spark, tmp_path):
    def arrive(second: int) -> StreamJob:
        failure = (at(second), "web", "s1", False, at(second))
        return deliver(spark, tmp_path, HealthStream, "health_checks", [failure])

    arrive(0)
    job = arrive(700)
    assert_rows_equal(job.read(), [("web", "s1", "UP", at(0), 0, at(0))])
    for _ in range(2):
        job.close()
        assert_rows_equal(job.read(), [("web", "s1", "DOWN", at(700), 1, at(700))])
    with pytest.raises(RuntimeError, match="closed"):
        arrive(800)


def test_raw_delivery_files_are_numbered_and_ingested_once(spark, tmp_path):
    # The broken line is made up for the test.
    files = {
        "b.csv": [SKY_CSV_HEADER, make_csv_line(1), "", "1,2"],
        "a.csv": [make_csv_line(2, "-9999", "galaxy")],
    }
    (tmp_path / "inbox").mkdir()
    for name, lines in files.items():
        (tmp_path / "inbox" / name).write_text("\n".join(lines))
        job = DeliveryIngest(spark, f"{tmp_path}/job")
        job.catch_up(stream_lines(spark, f"{tmp_path}/inbox"))

    accepted = job.accepted.read().select("file_name", "line_no", "objid")
    assert_rows_equal(accepted, [("b.csv", 2, 1), ("a.csv", 1, 2)])
    assert_rows_equal(job.quarantine.read(), [("b.csv", 4, "1,2", "field_count")])
    assert_rows_equal(job.read(), [(1, 2, 1, 1, 0, 1)])


def test_a_restarted_classifier_keeps_its_saved_model(spark, odd_tables, tmp_path):
    catalog = read_table(spark, odd_tables, "sky_objects")
    for name, kind, known in (
        ("a.csv", "star", catalog),
        ("b.csv", "galaxy", catalog.limit(0)),
    ):
        DeliveryClassifier(spark, f"{tmp_path}/job").train_once(known)
        lines = [
            SKY_CSV_HEADER,
            make_csv_line(1, "0.25", kind),
            make_csv_line(2, "NaN"),
            make_csv_line(3, "-9999"),
        ]
        rows = [
            (name, number, line, at(0)) for number, line in enumerate(lines, start=1)
        ]
        job = deliver(spark, tmp_path, DeliveryClassifier, "sky_csv_lines", rows)
    first, second = sorted(job.read().collect())
    assert (first[:3], second[:3]) == (("a.csv", 2, 1), ("b.csv", 2, 1))
    assert first.probability == second.probability != 0.5


def test_delivered_objects_are_classified_well(spark, larger_tables):
    scored = deliveries.classify_deliveries_stream(spark, larger_tables).toPandas()
    lines = run_sql(deliveries.PARSED_LINES_SQL, larger_tables).to_pandas()
    known = scored.merge(lines[lines.obj_type.isin(["galaxy", "star"])])
    assert len(known) > 400
    assert (known.prediction == (known.obj_type == "star")).mean() >= 0.86
