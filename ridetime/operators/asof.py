"""As-of joins: each row meets the first event at or after its own time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.operators.joins import join_on_hot_keys
from ridetime.operators.sequences import with_previous


def join_next_event(rows: DataFrame, at: str, events: DataFrame, event_at: str, tie: str) -> DataFrame:
    """``rows`` with the columns of the first event at or after ``at``; rows
    after the last event, or without a time, are left out.

    Of events at the same time the one with the smallest ``tie`` counts. Each
    event stands for the span since the one before it and is listed under the
    hours of that span, so that a row looks up its own hour instead of all
    events; an hour with very many rows is dealt over several tasks. Column
    names of the two sides must differ.
    """
    hour = lambda c: F.floor(F.unix_seconds(c) / 3600)
    first = events.where(F.col(event_at).isNotNull()).groupBy(event_at).agg(F.min_by(F.struct(*events.columns), tie).alias("_event"))
    spans = with_previous(first.withColumn("_all", F.lit(0)), ["_all"], event_at, {event_at: "_since"})
    listed = spans.withColumn("_hour", F.explode(F.sequence(hour(F.coalesce("_since", event_at)), hour(event_at)))).select(
        "_hour", "_since", F.col(event_at).alias("_until"), "_event"
    )
    # Rows from before the first event look it up under its own hour.
    opening = events.agg(F.min(hour(event_at))).first()[0]
    placed = rows.where(F.col(at).isNotNull()).withColumn("_hour", F.greatest(hour(at), F.lit(opening).cast("long")))
    met = join_on_hot_keys(placed, listed, ["_hour"], at)
    inside = (F.col(at) <= F.col("_until")) & (F.col("_since").isNull() | (F.col(at) > F.col("_since")))
    return met.where(inside).select(*rows.columns, "_event.*")
