"""Zone-to-zone rides.

A trip is two consecutive in-zone sightings of one track (line, direction,
vehicle) whose zones differ, departing at the last origin sighting and
arriving at the first destination sighting. Sightings outside every zone are
removed first, so they never split a visit. Because a zone change always
starts a new visit, the visit gap never changes which trips exist: one
``lead`` over the in-zone sightings of a track finds them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import LOCAL_TZ, MAX_RIDE_SECONDS, MIN_RIDE_SECONDS, TRACK
from ridetime.functions import gap_seconds, local_time, ride_minutes
from ridetime.operators.sequences import with_next
from ridetime.operators.zones import keep_in_zone, tag_zones
from ridetime.schemas import TRIP_COLUMNS


def trip_label(origin, destination):
    return F.concat_ws("_to_", origin, destination)


def zone_changes(in_zone: DataFrame) -> DataFrame:
    """Pairs of consecutive in-zone sightings of a track whose zones differ.

    Columns: track, zone, next_zone, departed_at, arrived_at, gap_seconds.
    The next sighting is found per track and day, with day boundaries
    stitched from one row per track-day, so no task holds a whole track.
    """
    nxt = with_next(
        in_zone.select(*TRACK, "zone", "position_at"),
        list(TRACK),
        "position_at",
        {"zone": "next_zone", "position_at": "arrived_at"},
    )
    paired = nxt.select(*TRACK, "zone", F.col("position_at").alias("departed_at"), "next_zone", "arrived_at")
    return paired.where(F.col("next_zone").isNotNull() & (F.col("next_zone") != F.col("zone"))).withColumn(
        "gap_seconds", gap_seconds("departed_at", "arrived_at")
    )


def filter_plausible_trips(changes: DataFrame, min_s: int = MIN_RIDE_SECONDS, max_s: int = MAX_RIDE_SECONDS) -> DataFrame:
    """Zone changes whose whole-second gap lies in [min_s, max_s]."""
    return changes.where(F.col("gap_seconds").between(min_s, max_s))


def label_trips(pairs: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Trip rows: label, departure, arrival, minutes and local departure."""
    return pairs.select(
        trip_label(F.col("zone"), F.col("next_zone")).alias("trip"),
        *TRACK,
        "departed_at",
        "arrived_at",
        ride_minutes("departed_at", "arrived_at").alias("ride_minutes"),
        local_time("departed_at", tz).alias("departed_local"),
    ).select(*TRIP_COLUMNS)


def trips_from_in_zone(
    in_zone: DataFrame, min_s: int = MIN_RIDE_SECONDS, max_s: int = MAX_RIDE_SECONDS, tz: str = LOCAL_TZ
) -> DataFrame:
    return label_trips(filter_plausible_trips(zone_changes(in_zone), min_s, max_s), tz)


def detect_trips(
    silver: DataFrame,
    zones,
    min_s: int = MIN_RIDE_SECONDS,
    max_s: int = MAX_RIDE_SECONDS,
    tz: str = LOCAL_TZ,
) -> DataFrame:
    """Trips from silver readings: tag zones, keep in-zone, pair, bound, label."""
    in_zone = keep_in_zone(tag_zones(silver, zones))
    return trips_from_in_zone(in_zone, min_s, max_s, tz)


def rejected_trip_pairs(
    silver: DataFrame, zones, min_s: int = MIN_RIDE_SECONDS, max_s: int = MAX_RIDE_SECONDS
) -> DataFrame:
    """Zone changes that are not trips because the ride was too short or too long."""
    changes = zone_changes(keep_in_zone(tag_zones(silver, zones)))
    reason = F.when(F.col("gap_seconds") < min_s, "too_short").when(F.col("gap_seconds") > max_s, "too_long")
    return (
        changes.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            trip_label(F.col("zone"), F.col("next_zone")).alias("trip"),
            *TRACK,
            "departed_at",
            "arrived_at",
            F.col("gap_seconds").cast("bigint").alias("gap_seconds"),
            "reason",
        )
    )


def trip_funnel(
    silver: DataFrame, zones, min_s: int = MIN_RIDE_SECONDS, max_s: int = MAX_RIDE_SECONDS
) -> DataFrame:
    """Per trip label: zone changes between consecutive in-zone readings, and
    how many became rides or were rejected as too short or too long.

    Shows how much the plausibility bounds remove, label by label; the
    counts add up: zone_changes = trips + too_short + too_long.
    """
    changes = zone_changes(keep_in_zone(tag_zones(silver, zones)))
    gap = F.col("gap_seconds")
    return changes.groupBy(trip_label(F.col("zone"), F.col("next_zone")).alias("trip")).agg(
        F.count(F.lit(1)).alias("zone_changes"),
        F.count(F.when(gap.between(min_s, max_s), 1)).alias("trips"),
        F.count(F.when(gap < min_s, 1)).alias("too_short"),
        F.count(F.when(gap > max_s, 1)).alias("too_long"),
    )
