from collections import defaultdict
from datetime import timedelta

import pytest

from quadrant.operators.alerts import AlertRule, backfill, find_alert_episodes
from quadrant.operators.health import HealthRule, find_outages, transitions
from quadrant.queries import scrapes
from quadrant.sources.tables import read_table, create_local_dataframe
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.odd_rows import EDGE_CASE_ROWS, at


def samples(spark, readings: dict[float, float], job: str = "services"):
    rows = [(at(second), job, "a", up) for second, up in readings.items()]
    return create_local_dataframe(
        spark, rows, "ts timestamp, job string, instance string, up double"
    )


@pytest.mark.parametrize(
    ("readings", "expected"),
    [
        ({0: 0, 299.999999: 0}, [(at(0), None, None)]),
        ({0: 0, 300: 0, 330: 0, 360: 1}, [(at(0), at(300), at(360))]),
        (
            {0: 0, 180: 1, 240: 0, 360: 0},
            [(at(0), None, at(180)), (at(240), None, None)],
        ),
    ],
)
def test_alert_fires_only_after_five_consecutive_minutes(spark, readings, expected):
    actual_df = find_alert_episodes(samples(spark, readings))
    assert_rows_equal(
        actual_df.select("started_at", "fired_at", "resolved_at"), expected
    )


def test_alert_rule_configures_job_threshold_and_duration(spark):
    rule = AlertRule(
        "LowCapacity", job="disks", threshold=10, duration=timedelta(seconds=30)
    )
    samples_df = samples(spark, {0: 10, 10: 9, 40: 3}, job="disks").union(
        samples(spark, {0: 0})
    )
    assert_rows_equal(
        find_alert_episodes(samples_df, rule).select("started_at", "fired_at"),
        [(at(10), at(40))],
    )


def test_single_sample_goes_stale_before_alert_fires(spark):
    expected = [("a", at(60 * minute), at(0), "pending") for minute in range(5)]
    assert_rows_equal(backfill(samples(spark, {0: 0})), expected)


def test_hourly_buckets_use_utc_regardless_of_session_time_zone(
    spark, setting, odd_tables
):
    setting("spark.sql.session.timeZone", "Asia/Kathmandu")
    actual_df = scrapes.instance_availability(spark, odd_tables)
    assert_matches_sql(actual_df, scrapes.HOURLY_AVAILABILITY_SQL, odd_tables)


def reference_state_transitions(rows: list[tuple], rule: HealthRule) -> list[tuple]:
    checks = defaultdict(dict)
    for ts, backend, server, ok, _ in rows:
        if ok is not None:
            checks[backend, server][ts] = ok and checks[backend, server].get(ts, True)
    state_changes = []
    for server, results in checks.items():
        is_up = True
        mismatch_streak = 0
        state_start_ts = min(results)
        for ts, ok in sorted(results.items()):
            mismatch_streak = mismatch_streak + 1 if ok != is_up else 0
            if mismatch_streak == (rule.fall if is_up else rule.rise):
                state_changes.append(
                    (
                        *server,
                        ts,
                        "UP" if ok else "DOWN",
                        (ts - state_start_ts).total_seconds(),
                    )
                )
                is_up, mismatch_streak, state_start_ts = ok, 0, ts
    return state_changes


@pytest.mark.usefixtures("tiny_pieces")
@pytest.mark.parametrize(
    "rule", [HealthRule(1, 1), HealthRule(3, 2), HealthRule(2, 5)], ids=str
)
def test_transitions_match_reference_state_machine(spark, odd_tables, rule):
    expected = reference_state_transitions(EDGE_CASE_ROWS["health_checks"], rule)
    assert_rows_equal(
        transitions(read_table(spark, odd_tables, "health_checks"), rule), expected
    )


def test_no_outage_when_one_server_recovers_as_another_fails(spark):
    results = {"s1": [0, 0, 1, 0, 0, 0], "s2": [1, 0, 0, 0, 0, 1]}
    rows = [
        (at(10 * n), "web", server, bool(ok))
        for server, checks in results.items()
        for n, ok in enumerate(checks)
    ]
    schema = "ts timestamp, backend string, server_name string, ok boolean"
    checks = create_local_dataframe(spark, rows, schema)
    assert_rows_equal(find_outages(checks), [("web", at(40), at(50), 2)])
