"""Replay one period's raw files after a cleaning rule was mended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import DEFAULT_BOX, MAX_AGE_MINUTES, MAX_AHEAD_MINUTES, Box
from ridetime.functions import parse_instant
from ridetime.operators.cleaning import clean_positions
from ridetime.plans.incremental import (
    RIDE_SPAN,
    replace_silver_window,
    replace_trips_window,
    trips_in_window,
    utc_time,
)
from ridetime.plans.layers import store_ride_stats
from ridetime.schemas import TRIP_COLUMNS
from ridetime.sources.catalog import fresh_table
from ridetime.sources.scratch import materialise


def runs_of_period(start: dt.datetime, end: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """First and last run that can hold valid readings of [start, end)."""
    return utc_time(start) - dt.timedelta(minutes=MAX_AHEAD_MINUTES), utc_time(end) + dt.timedelta(minutes=MAX_AGE_MINUTES)


def reprocess_period(
    landed: DataFrame, zones, names: dict[str, str], start: dt.datetime, end: dt.datetime, box: Box = DEFAULT_BOX
) -> DataFrame:
    """Correct the stored layers for readings with a GPS time in [start, end).

    The period's silver rows are replaced by what today's rules make of the
    raw files; all other readings stay as stored. Rides that depart up to one
    ride before the period, or in it, are found anew, and the statistics are
    published again. ``landed`` may hold more files than the period needs:
    those of other runs are skipped before their readings are unpacked,
    whatever folder they lie in. ``names`` maps silver, trips and stats to
    table names. Returns the trips table.

    Each step gives the same rows when it is repeated, and the later steps
    depend on the stored silver rows only, so a stopped run is mended by
    running it again. An empty period changes nothing.
    """
    if start < end:
        first, last = runs_of_period(start, end)
        runs = landed.where(parse_instant("run_at").between(F.lit(first), F.lit(last)))
        replace_silver_window(materialise(clean_positions(runs, box)), names["silver"], start, end)
        since = utc_time(start) - RIDE_SPAN
        rides = trips_in_window(fresh_table(landed.sparkSession, names["silver"]), zones, since, end)
        replace_trips_window(materialise(rides), names["trips"], since, end)
        store_ride_stats(fresh_table(landed.sparkSession, names["trips"]), names["stats"])
    return fresh_table(landed.sparkSession, names["trips"]).select(*TRIP_COLUMNS)
