"""Server states derived from load balancer health checks: ``(backend, server_name, ts, ok)``.

The rule is a state machine, but it needs no sequential pass: a long enough streak of equal results
determines the state regardless of history. So the latest such streak gives a server's state.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quadrant.functions.times import MICROS_PER_SECOND, micros_between
from quadrant.operators.ordering import (
    OrderedGroups,
    last_non_null,
    previous_non_null,
    running_sum,
)
from quadrant.sources.workspace import checkpointed

SERVER_KEY = ("backend", "server_name")
STATE_SCHEMA = (
    "backend string, server_name string, current_state string, state_since timestamp, "
    "n_falls bigint, last_check_at timestamp, last_ok boolean, streak bigint"
)


@dataclass(frozen=True)
class HealthRule:
    """A server starts up; ``fall`` consecutive failures mark it down, ``rise`` passes mark it up."""

    fall: int = 2
    rise: int = 1

    def __post_init__(self) -> None:
        if self.fall < 1 or self.rise < 1:
            raise ValueError("fall and rise must be at least 1")

    def verdict(self) -> Column:
        """Return true if the streak marks the server down, false if up, null if it is too short."""
        return F.expr(
            f"if(streak >= if(ok, {self.rise:d}, {self.fall:d}), NOT ok, NULL)"
        )


def transitions(df: DataFrame, rule: HealthRule = HealthRule()) -> DataFrame:
    """Return one row per state transition, with the seconds spent in the previous state."""
    changes = (
        _first_checks_and_transitions(df, rule)
        .scan(since=previous_non_null(F.col("ts")))
        .rows()
    )
    duration = micros_between(F.coalesce("since", "ts"), "ts") / MICROS_PER_SECOND
    return changes.where("down != was_down").select(
        *SERVER_KEY,
        "ts",
        _state_name(F.col("down")).alias("new_state"),
        duration.alias("seconds_before"),
    )


def find_outages(df: DataFrame, rule: HealthRule = HealthRule()) -> DataFrame:
    """Return the periods in which a backend had servers but none of them was up."""
    deltas = checkpointed(
        _first_checks_and_transitions(df, rule)
        .rows()
        .groupBy("backend", "ts")
        .agg(
            F.expr("count_if(check_no = 1)").alias("joined"),
            F.expr("sum(int(check_no = 1) + int(was_down) - int(down))").alias(
                "came_up"
            ),
        )
    )
    boundaries = (
        OrderedGroups.of(deltas, ["backend"], ["ts"])
        .scan(
            n_servers=running_sum(F.col("joined")), n_up=running_sum(F.col("came_up"))
        )
        .assign(
            is_out=F.expr("n_up = 0"),
            was_out=F.expr("n_up = came_up AND n_servers > joined"),
        )
        .where(F.expr("is_out != was_out"))
        .scan(started_at=last_non_null(F.expr("if(is_out, ts, NULL)")))
        .rows()
    )
    return boundaries.groupBy("backend", "started_at").agg(
        F.expr("max(if(was_out, ts, NULL))").alias("ended_at"),
        F.min("n_servers").alias("n_servers"),
    )


def compare_rules(df: DataFrame, rules: Sequence[HealthRule]) -> DataFrame:
    """Return the DOWN transition count, downtime in seconds and final state per server and rule.

    All rules are evaluated as columns in a single pass, so checks are not duplicated per rule.
    """
    rules_by_col = {f"was_down_{i}": rule for i, rule in enumerate(rules)}
    previous_states = {
        name: previous_non_null(rule.verdict()) for name, rule in rules_by_col.items()
    }
    checks = (
        _with_streaks(_deduplicate_checks(df), rules, like=df)
        .scan(previous_ts=previous_non_null(F.col("ts")), **previous_states)
        .rows()
        .withColumn("elapsed", micros_between("previous_ts", "ts"))
    )

    def summarise_rule(name: str, rule: HealthRule) -> Column:
        was_down = F.col(name).eqNullSafe(True)
        is_down = F.coalesce(rule.verdict(), was_down)
        return F.struct(
            F.lit(rule.fall).alias("fall"),
            F.lit(rule.rise).alias("rise"),
            F.count_if(is_down & ~was_down).alias("n_falls"),
            F.expr(f"sum(if({name}, elapsed, 0)) / {MICROS_PER_SECOND}").alias(
                "down_seconds"
            ),
            F.max_by(is_down, "ts").alias("ends_down"),
        )

    summaries = F.array(
        *(summarise_rule(name, rule) for name, rule in rules_by_col.items())
    )
    return (
        checks.groupBy(*SERVER_KEY)
        .agg(summaries.alias("rules"))
        .select(*SERVER_KEY, F.inline("rules"))
    )


def update_states(
    states: DataFrame, new_checks: DataFrame, rule: HealthRule = HealthRule()
) -> DataFrame:
    """Return the updated ``STATE_SCHEMA`` row for each server with checks in ``new_checks``.

    The checks must be later than the server's row in ``states``, if it has one. That row is
    treated as an initial check, weighted by the length of its last streak.
    """
    previous_states = states.selectExpr(
        *SERVER_KEY,
        "last_check_at AS ts",
        "last_ok AS ok",
        "streak AS weight",
        "current_state = 'DOWN' AS known_down",
        "state_since AS known_since",
        "n_falls AS known_falls",
    )
    checks = previous_states.unionByName(
        _deduplicate_checks(new_checks), allowMissingColumns=True
    )
    checks_with_state = _with_states(
        _with_streaks(
            checks, [rule], like=new_checks, weight=F.coalesce("weight", F.lit(1))
        ),
        rule,
        known_down=F.col("known_down"),
    )
    servers = (
        checks_with_state.rows()
        .groupBy(*SERVER_KEY)
        .agg(
            _state_name(F.max_by("down", "ts")).alias("current_state"),
            F.expr(
                "coalesce(max(if(down != was_down, ts, known_since)), min(ts)) AS state_since"
            ),
            F.expr(
                "coalesce(max(known_falls), 0) + count_if(down AND NOT was_down)"
            ).alias("n_falls"),
            F.max("ts").alias("last_check_at"),
            F.max_by("ok", "ts").alias("last_ok"),
            F.max_by("streak", "ts").alias("streak"),
            F.bool_or(F.isnull("weight")).alias("has_news"),
        )
    )
    return servers.where("has_news").drop("has_news")


def _deduplicate_checks(df: DataFrame) -> DataFrame:
    """Return one check per server and ``ts``, marked as failed if any of its rows failed."""
    return (
        df.where("ok IS NOT NULL")
        .groupBy(*SERVER_KEY, "ts")
        .agg(F.bool_and("ok").alias("ok"))
    )


def _with_streaks(
    checks: DataFrame,
    rules: Sequence[HealthRule],
    like: DataFrame,
    weight: Column | int = 1,
) -> OrderedGroups:
    """Add ``check_no`` and ``streak``, the number of consecutive checks with the same result.

    Checks too far into a streak to affect the state under ``rules`` are dropped and not counted.
    In a healthy pool that is nearly all of them.
    """
    max_threshold = max(max(rule.fall, rule.rise) for rule in rules)

    def is_near_streak_boundary(window: WindowSpec) -> Column:
        net_passes = F.sum(F.expr("if(ok, 1, -1)")).over(
            window.rowsBetween(-max_threshold, 1)
        )
        return F.abs(net_passes) < max_threshold + 2

    return (
        OrderedGroups.of(checks, SERVER_KEY, ["ts"], like=like)
        .thin(is_near_streak_boundary)
        .scan(check_no=running_sum(F.lit(weight)))
        .scan(
            last_pass=last_non_null(F.expr("if(ok, check_no, NULL)")),
            last_failure=last_non_null(F.expr("if(ok, NULL, check_no)")),
        )
        .assign(
            streak=F.expr("check_no - coalesce(if(ok, last_failure, last_pass), 0)")
        )
    )


def _with_states(
    checks: OrderedGroups, rule: HealthRule, known_down: Column | None = None
) -> OrderedGroups:
    """Add the state before and after each check, as ``was_down`` and ``down``."""
    verdict = F.coalesce(F.lit(known_down), rule.verdict())
    was_down = F.coalesce("earlier_verdict", F.lit(known_down), F.lit(False))
    return checks.scan(earlier_verdict=previous_non_null(verdict)).assign(
        was_down=was_down, down=F.coalesce(verdict, was_down)
    )


def _first_checks_and_transitions(df: DataFrame, rule: HealthRule) -> OrderedGroups:
    checks = _with_states(_with_streaks(_deduplicate_checks(df), [rule], like=df), rule)
    return checks.keep_few(F.expr("check_no = 1 OR down != was_down"))


def _state_name(is_down: Column) -> Column:
    return F.when(is_down, "DOWN").otherwise("UP")
