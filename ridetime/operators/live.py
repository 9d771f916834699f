"""Buses under way at an instant, and when they may be expected."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.config import LOCAL_TZ, MAX_RIDE_SECONDS, TRACK
from ridetime.functions import day_type, local_time, shift_minutes
from ridetime.operators.joins import join_on_keys
from ridetime.operators.stats import BUCKET, ride_time_stats
from ridetime.operators.trips import filter_plausible_trips, label_trips, trip_label, zone_changes
from ridetime.operators.zones import keep_in_zone

#: A track whose last reading is older than this no longer counts as under way.
LAST_SEEN_MINUTES = 5


def tracks_under_way(
    tagged: DataFrame, as_of: dt.datetime, seen_minutes: int = LAST_SEEN_MINUTES, ride_minutes: int = MAX_RIDE_SECONDS // 60
) -> DataFrame:
    """Tracks between zones at ``as_of``, with the zone they left and when.

    ``tagged`` holds readings with their zone (null when in none). A track is
    under way when its last reading is at most ``seen_minutes`` old and in no
    zone, and its last in-zone reading at most ``ride_minutes`` old. Only
    readings of that span are looked at, and both last readings come from one
    aggregate that is combined before its shuffle.
    """
    now = F.lit(as_of)
    recent = tagged.where(F.col("position_at") >= shift_minutes(now, -max(ride_minutes, seen_minutes)))
    in_zone_at = F.when(F.col("zone").isNotNull(), F.col("position_at"))
    last = recent.groupBy(*TRACK).agg(
        F.max("position_at").alias("seen_at"), F.max(in_zone_at).alias("left_at"), F.max_by("zone", in_zone_at).alias("origin")
    )
    moving = (F.col("seen_at") > F.col("left_at")) & (F.col("seen_at") >= shift_minutes(now, -seen_minutes))
    return last.where(moving & (F.col("left_at") >= shift_minutes(now, -ride_minutes))).select(*TRACK, "origin", "left_at")


def _later(at: str, minutes: str) -> Column:
    """``at`` moved by a fractional number of minutes."""
    return F.timestamp_micros(F.unix_micros(at) + F.round(F.col(minutes) * 60_000_000).cast("long"))


def live_arrivals(tagged: DataFrame, as_of: dt.datetime, tz: str = LOCAL_TZ) -> DataFrame:
    """Per track under way and trip that its line makes from the zone it left:
    the typical and the bad-day arrival time.

    ``tagged`` holds the readings known at ``as_of``, with their zones; rides
    and statistics come from them too. Both times are null for trips without
    statistics in the departure's day type and local hour. ``tagged`` is read
    twice: store it first.
    """
    changes = filter_plausible_trips(zone_changes(keep_in_zone(tagged)))
    known = changes.select("line", "direction", F.col("zone").alias("origin"), trip_label(F.col("zone"), F.col("next_zone")).alias("trip")).distinct()
    stats = ride_time_stats(label_trips(changes, tz)).select(*BUCKET, "p50_minutes", "p90_minutes")
    local = local_time("left_at", tz)
    due = join_on_keys(tracks_under_way(tagged, as_of), known, ["line", "direction", "origin"])
    due = due.withColumn("day_type", day_type(local)).withColumn("hour_local", F.hour(local).cast("int"))
    return join_on_keys(due, stats, BUCKET, "left").select(
        *TRACK,
        "trip",
        "left_at",
        _later("left_at", "p50_minutes").alias("expected_at"),
        _later("left_at", "p90_minutes").alias("bad_day_at"),
    )
