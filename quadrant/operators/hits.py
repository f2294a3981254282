"""Reconstruction of hit counter values from stored hit events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.operators.ordering import OrderedGroups, running_sum


def number_hits(hits: DataFrame, tiebreak_col: str | None = None) -> DataFrame:
    """Number hits overall and per type, ordered by ``ts, event_id, event_type`` with nulls last.

    Hits that tie on all three are interchangeable. If a hit can have very many duplicates, pass a
    ``tiebreak_col`` that distinguishes them, so that they can be numbered across several tasks.
    """
    order = [F.isnull("ts"), "ts", "event_id", F.isnull("event_type"), "event_type"]
    return (
        OrderedGroups.of(
            hits, by=[], order=[*order, tiebreak_col] if tiebreak_col else order
        )
        .scan(hit_number=running_sum(F.lit(1)))
        .subgroups(by=["event_type"], order=["hit_number"])
        .scan(type_hit_number=running_sum(F.lit(1)))
        .rows()
        .select("hit_number", "event_id", "event_type", "type_hit_number")
    )
