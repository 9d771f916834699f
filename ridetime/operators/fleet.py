"""Fleet and reading-quality reports over flattened or silver readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.config import LOCAL_TZ, TRACK
from ridetime.functions import haversine_m, local_time
from ridetime.operators.joins import join_on_keys
from ridetime.operators.percentiles import observed_percentiles
from ridetime.operators.sequences import with_surroundings


def reading_ages(flat: DataFrame) -> DataFrame:
    """(line, direction, age_s) of successful readings with both times known:
    run time minus GPS time in seconds, negative when the reading is ahead."""
    r = flat.where(F.col("error").isNull() & F.col("position_at").isNotNull() & F.col("run_at").isNotNull())
    return r.select(
        "line", "direction", ((F.unix_micros("run_at") - F.unix_micros("position_at")) / 1e6).alias("age_s")
    )


def reading_age_stats(flat: DataFrame) -> DataFrame:
    """How old readings are when fetched, per line and direction."""
    return reading_age_summary(reading_ages(flat))


def reading_age_summary(r: DataFrame) -> DataFrame:
    """Counts, observed p50/p90 and stale and ahead shares from
    :func:`reading_ages` rows.

    Ages have microsecond resolution and a trunk line polled by every
    collector can hold a large share of all readings, so the percentiles use
    the sketch-bracketed ``band`` plan: no task holds a whole line.
    """
    keys = ["line", "direction"]
    pct = observed_percentiles(r, keys, "age_s", {"p50_age_s": 0.5, "p90_age_s": 0.9}, method="band")
    agg = r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("age_s") > 300, 1)).alias("_stale"),
        F.count(F.when(F.col("age_s") < -60, 1)).alias("_ahead"),
    )
    return join_on_keys(agg, pct, keys).select(
        *keys,
        "readings",
        "p50_age_s",
        "p90_age_s",
        (F.col("_stale") / F.col("readings")).alias("stale_share"),
        (F.col("_ahead") / F.col("readings")).alias("ahead_share"),
    )


def repeated_readings(flat: DataFrame) -> DataFrame:
    """How often the feed repeats a reading, per line and direction.

    Two aggregation levels: per (line, direction, vehicle, position_at), then
    per (line, direction); both combine on the map side, so a trunk line
    polled by every collector is reduced before it is shuffled.
    """
    r = flat.where(F.col("error").isNull() & F.col("position_at").isNotNull())
    per_reading = r.groupBy("line", "direction", "vehicle", "position_at").agg(F.count(F.lit(1)).alias("n"))
    out = per_reading.groupBy("line", "direction").agg(
        F.sum("n").cast("bigint").alias("readings"), F.count(F.lit(1)).alias("distinct_readings")
    )
    return out.select(
        "line",
        "direction",
        "readings",
        "distinct_readings",
        (F.col("readings") - F.col("distinct_readings")).alias("repeats"),
        ((F.col("readings") - F.col("distinct_readings")) / F.col("readings")).alias("repeat_share"),
    )


def _service_date(tz: str):
    return F.to_date(local_time("position_at", tz))


def distinct_vehicles_approx(silver: DataFrame, tz: str = LOCAL_TZ, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct vehicles per line, direction and local service date.

    HyperLogLog++ sketches merge across partitions, so no vehicle list is
    gathered anywhere; ``rsd`` is the relative standard deviation.
    """
    return silver.groupBy("line", "direction", _service_date(tz).alias("service_date")).agg(
        F.approx_count_distinct("vehicle", rsd).alias("vehicles")
    )


def hourly_active_vehicles(silver: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Exact distinct vehicles and readings per line, direction and local hour."""
    hour = F.date_trunc("hour", local_time("position_at", tz)).cast("timestamp_ntz")
    per_vehicle = silver.groupBy("line", "direction", hour.alias("hour_start"), "vehicle").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_vehicle.groupBy("line", "direction", "hour_start").agg(
        F.count("vehicle").alias("vehicles"), F.sum("n").cast("bigint").alias("readings")
    )


def fleet_activity(silver: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per vehicle and local service date: first and last sighting, readings,
    (line, direction) pairs served and accessibility."""
    return silver.groupBy("vehicle", _service_date(tz).alias("service_date")).agg(
        F.min("position_at").alias("first_seen"),
        F.max("position_at").alias("last_seen"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(F.struct("line", "direction")).alias("lines"),
        F.max("accessible").alias("accessible"),
    )


def accessible_share(silver: DataFrame) -> DataFrame:
    """Share of readings from accessible vehicles, per line and direction."""
    out = silver.groupBy("line", "direction").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("accessible"), 1)).alias("accessible_readings"),
        F.count(F.when(F.col("accessible").isNull(), 1)).alias("unknown_readings"),
    )
    known = F.col("readings") - F.col("unknown_readings")
    return out.withColumn(
        "accessible_share", F.when(known > 0, F.col("accessible_readings") / known)
    )


def positions_per_minute(silver: DataFrame) -> DataFrame:
    """One row per track and minute: the minute's latest reading and the count."""
    minute = F.date_trunc("minute", "position_at")
    s = silver.withColumn("minute", minute)
    w = Window.partitionBy(*TRACK, "minute")
    ranked = s.withColumn("_rn", F.row_number().over(w.orderBy(F.col("position_at").desc()))).withColumn(
        "readings", F.count(F.lit(1)).over(w)
    )
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def gps_jump_filter(silver: DataFrame, max_speed_kmh: float = 120.0) -> DataFrame:
    """Silver rows without GPS jumps of one or two readings.

    A leg between two readings of a track is impossible when it implies more
    than ``max_speed_kmh``. Removed are readings whose legs from the previous
    and to the next reading are both impossible, and two readings in a row
    that lie together but are out of reach from both sides, while two
    readings before and two after them reach each other. A good reading between two jumps stays: the
    readings beyond the jumps reach it. The first and last reading of a track
    stay, since one impossible leg cannot tell which end is wrong.
    """
    here = F.struct("lat", "lon", "position_at")
    s = silver.withColumn("_here", here)
    s = with_surroundings(s, list(TRACK), "position_at", "_here", ("_before2", "_before", "_after", "_after2"))

    def impossible(a: str, b: str) -> Column:
        """Null when either reading is missing."""
        a, b = F.col(a), F.col(b)
        seconds = F.abs(F.unix_micros(b["position_at"]) - F.unix_micros(a["position_at"])) / 1e6
        return haversine_m(a["lat"], a["lon"], b["lat"], b["lon"]) / seconds > max_speed_kmh / 3.6

    def surely(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    arriving, leaving = impossible("_before", "_here"), impossible("_here", "_after")
    # The neighbour on this side is the one that jumped, not this reading;
    # near the end of a track only the other side can tell.
    jumped_before = impossible("_before2", "_before") & ~impossible("_before2", "_here")
    jumped_after = impossible("_after", "_after2") & ~impossible("_here", "_after2")
    jumps_around = F.coalesce(jumped_before & jumped_after, jumped_before, jumped_after)
    single = arriving & leaving & ~surely(jumps_around)
    first_of_two = (
        arriving
        & ~leaving
        & impossible("_after", "_after2")
        & ~impossible("_before", "_after2")
        & ~impossible("_before2", "_before")
    )
    second_of_two = (
        leaving
        & ~arriving
        & impossible("_before2", "_before")
        & ~impossible("_before2", "_after")
        & ~impossible("_after", "_after2")
    )
    return s.where(~(surely(single) | surely(first_of_two) | surely(second_of_two))).select(*silver.columns)
