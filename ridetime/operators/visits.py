"""Zone visits: gaps and islands over each track's in-zone sightings.

A visit starts on a track's first in-zone sighting, on a zone change, or
after a gap strictly longer than ``gap`` minutes. The previous sighting, the
running count of visit starts and the next visit are computed per track and
day and stitched across days (:mod:`ridetime.operators.sequences`), so no
task holds a whole track's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import TRACK, VISIT_GAP_MINUTES
from ridetime.functions import shift_minutes
from ridetime.operators.sequences import running_sum, with_next, with_previous


def previous_sighting(in_zone: DataFrame) -> DataFrame:
    """Each in-zone sighting with the zone and time of the track's previous one."""
    return with_previous(
        in_zone.select(*TRACK, "position_at", "zone"),
        list(TRACK),
        "position_at",
        {"zone": "prev_zone", "position_at": "prev_at"},
    )


def number_visits(previous: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """``visit_id``: running count of visit starts in the track, from 1."""
    starts = (
        F.col("prev_zone").isNull()
        | (F.col("prev_zone") != F.col("zone"))
        | (F.col("position_at") > shift_minutes("prev_at", gap_minutes))
    )
    numbered = running_sum(
        previous.select(*TRACK, "position_at", "zone", "prev_zone", "prev_at"),
        list(TRACK),
        "position_at",
        F.when(starts, 1).otherwise(0).cast("bigint"),
        "visit_id",
    )
    return numbered.select(*TRACK, "position_at", "zone", "visit_id")


def zone_visits(numbered: DataFrame) -> DataFrame:
    """One row per visit: zone, first and last sighting."""
    return numbered.groupBy(*TRACK, "visit_id", "zone").agg(
        F.min("position_at").alias("entered_at"),
        F.max("position_at").alias("left_at"),
    )


def pair_visits(visits: DataFrame) -> DataFrame:
    """Each visit with the zone and entry time of the track's next visit."""
    return with_next(
        visits.select(*TRACK, "visit_id", "zone", "entered_at", "left_at"),
        list(TRACK),
        "entered_at",
        {"zone": "next_zone", "entered_at": "next_entered_at"},
    )
