"""Raw readings to silver: flatten, validate, deduplicate.

The feed repeats a vehicle's last reading until it reports again, so one
(track, GPS time) arrives in several runs. Silver keeps one row per
(line, direction, vehicle, position_at): the earliest *valid* run's reading.
Validation comes first, so a reading too far ahead in one run can still enter
through a later run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.config import DEFAULT_BOX, MAX_AGE_MINUTES, MAX_AHEAD_MINUTES, Box
from ridetime.functions import parse_instant, shift_minutes
from ridetime.schemas import SILVER_COLUMNS

DEDUP_KEY = ("line", "direction", "vehicle", "position_at")

# Survivor order within a dedup key: earliest run, then the remaining
# columns so that the choice is deterministic (and a task retry reproduces it).
def dedup_order() -> list[Column]:
    return [
        F.col("run_at").asc(),
        F.col("line_code").asc_nulls_last(),
        F.col("source_file").asc(),
        F.col("lat").asc(),
        F.col("lon").asc(),
        F.col("accessible").asc_nulls_last(),
    ]


def explode_polls(snapshots: DataFrame) -> DataFrame:
    """One row per poll (element of ``lines``) with its file and parsed run time.

    A null or empty ``lines`` gives no rows. ``poll_index`` is 1-based.
    """
    return snapshots.select(
        "file_path",
        parse_instant("run_at").alias("run_at"),
        F.posexplode("lines").alias("_pos", "poll"),
    ).select(
        "file_path",
        (F.col("_pos") + 1).cast("int").alias("poll_index"),
        "run_at",
        F.col("poll.line").alias("line"),
        F.col("poll.direction").alias("direction"),
        F.col("poll.code").alias("code"),
        F.col("poll.requested_at").alias("requested_at"),
        F.col("poll.error").alias("error"),
        F.col("poll.response").alias("response"),
    )


def flatten_positions(snapshots: DataFrame) -> DataFrame:
    """Every vehicle reading of every snapshot, before validation.

    Two generators: polls, then vehicles; null or empty arrays give no rows.
    The poll's error is kept so that later rules can judge it; ``ta`` stays as
    delivered next to its parsed ``position_at``.
    """
    polls = snapshots.select(
        F.col("file_path").alias("source_file"),
        parse_instant("run_at").alias("run_at"),
        F.explode("lines").alias("poll"),
    )
    readings = polls.select(
        "source_file",
        "run_at",
        F.col("poll.line").alias("line"),
        F.col("poll.direction").alias("direction"),
        F.col("poll.code").alias("line_code"),
        F.col("poll.error").alias("error"),
        F.explode("poll.response.vs").alias("v"),
    )
    return readings.select(
        "line",
        "direction",
        "line_code",
        "error",
        F.col("v.p").alias("vehicle"),
        F.col("v.a").alias("accessible"),
        F.col("v.ta").alias("ta"),
        parse_instant(F.col("v.ta")).alias("position_at"),
        F.col("v.py").alias("lat"),
        F.col("v.px").alias("lon"),
        "run_at",
        "source_file",
    )


def _spread(valid: Column) -> Column:
    """Extra window key: 0 for valid readings, which are ranked within their
    dedup key, and a content hash for invalid ones, which need no rank. Invalid
    readings share keys freely (every unparseable GPS time of a vehicle has a
    null ``position_at``), so without it one key could gather them all."""
    return F.when(valid, F.lit(0).cast("long")).otherwise(
        F.xxhash64("source_file", "line", "direction", "vehicle", "ta", "lat", "lon", "error", "run_at")
    )


def ok_poll(error: Column | None = None) -> Column:
    return (error if error is not None else F.col("error")).isNull()


def in_box(box: Box = DEFAULT_BOX) -> Column:
    """Inclusive box test; a null coordinate fails."""
    return F.coalesce(
        F.col("lat").between(box.lat_min, box.lat_max) & F.col("lon").between(box.lon_min, box.lon_max),
        F.lit(False),
    )


def is_fresh(max_age: int = MAX_AGE_MINUTES, max_ahead: int = MAX_AHEAD_MINUTES) -> Column:
    """GPS time within [run_at - max_age, run_at + max_ahead] minutes; nulls fail."""
    return F.coalesce(
        F.col("position_at").between(
            shift_minutes("run_at", -max_age), shift_minutes("run_at", max_ahead)
        ),
        F.lit(False),
    )


def drop_failed_polls(df: DataFrame) -> DataFrame:
    """Readings of polls that succeeded (null error)."""
    return df.where(ok_poll())


def filter_bbox(df: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Readings inside the service-area box."""
    return df.where(in_box(box))


def filter_fresh(df: DataFrame, max_age: int = MAX_AGE_MINUTES, max_ahead: int = MAX_AHEAD_MINUTES) -> DataFrame:
    """Readings whose GPS time is neither stale nor ahead of the run."""
    return df.where(is_fresh(max_age, max_ahead))


def valid_readings(
    snapshots: DataFrame,
    box: Box = DEFAULT_BOX,
    max_age: int = MAX_AGE_MINUTES,
    max_ahead: int = MAX_AHEAD_MINUTES,
) -> DataFrame:
    """Flattened readings passing every validation rule, in silver's columns."""
    flat = flatten_positions(snapshots)
    return flat.where(ok_poll() & in_box(box) & is_fresh(max_age, max_ahead)).select(*SILVER_COLUMNS)


def dedup_positions(valid: DataFrame) -> DataFrame:
    """Keep one reading per (line, direction, vehicle, position_at): the earliest run.

    ``row_number() == 1`` lets Spark insert a partial top-1 on the map side of
    the shuffle, so repeated readings are dropped before they are exchanged.
    The time comes first in the key: few readings share it, so sorting seldom
    has to compare the texts.
    """
    w = Window.partitionBy(*reversed(DEDUP_KEY)).orderBy(*dedup_order())
    return valid.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_positions(
    snapshots: DataFrame,
    box: Box = DEFAULT_BOX,
    max_age: int = MAX_AGE_MINUTES,
    max_ahead: int = MAX_AHEAD_MINUTES,
) -> DataFrame:
    """Silver rows from landed snapshots: flatten, validate, deduplicate."""
    return dedup_positions(valid_readings(snapshots, box, max_age, max_ahead))


def cleaning_funnel(snapshots: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """One row of reading counts after each rule, from raw readings to silver.

    Silver keeps one reading per key, so its count is the number of distinct
    keys of valid readings. Both aggregates are combined before their shuffle:
    invalid readings share one null key, and no reading is sorted.
    """
    flat = flatten_positions(snapshots)
    ok = ok_poll()
    box_ok = ok & in_box(box)
    fresh = box_ok & is_fresh()
    per_key = flat.groupBy(F.when(fresh, F.struct(*DEDUP_KEY)).alias("_key")).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count(F.when(ok, 1)).alias("ok_polls"),
        F.count(F.when(box_ok, 1)).alias("in_box"),
        F.count(F.when(fresh, 1)).alias("fresh"),
    )
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("raw", "ok_polls", "in_box", "fresh")]
    return per_key.agg(*totals, F.count("_key").alias("silver"))


def rejected_positions(snapshots: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Every raw reading that did not become a silver row, with the first rule it broke.

    Reasons in order: failed_poll, outside_box, bad_time, stale, ahead and
    duplicate (valid, but another reading of its key was kept).
    """
    flat = flatten_positions(snapshots)
    age_ok = F.col("position_at") >= shift_minutes("run_at", -MAX_AGE_MINUTES)
    ahead_ok = F.col("position_at") <= shift_minutes("run_at", MAX_AHEAD_MINUTES)
    reason = (
        F.when(~ok_poll(), "failed_poll")
        .when(~in_box(box), "outside_box")
        .when(F.col("position_at").isNull() | F.col("run_at").isNull(), "bad_time")
        .when(~age_ok, "stale")
        .when(~ahead_ok, "ahead")
    )
    # One pass: rank the valid readings of each key in silver's order, so the
    # kept rows are precisely silver's and the others are its duplicates.
    tagged = flat.withColumn("reason", reason)
    w = Window.partitionBy(*DEDUP_KEY, _spread(F.col("reason").isNull())).orderBy(*dedup_order())
    ranked = tagged.withColumn("_rn", F.row_number().over(w))
    final = F.coalesce(F.col("reason"), F.when(F.col("_rn") > 1, F.lit("duplicate")))
    return ranked.select(
        "source_file", "line", "direction", "vehicle", "ta", "run_at", final.alias("reason")
    ).where(F.col("reason").isNotNull())
