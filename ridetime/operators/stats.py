"""Ride-time statistics over trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import LOCAL_TZ
from ridetime.functions import day_type, local_time
from ridetime.operators.joins import join_on_hot_keys, join_on_keys
from ridetime.operators.percentiles import observed_percentiles, percentiles_from_counts

P50_P90 = {"p50_minutes": 0.5, "p90_minutes": 0.9}
BUCKET = ["trip", "day_type", "hour_local"]


def time_buckets(trips: DataFrame) -> DataFrame:
    """Trips with day_type (weekend on Saturday and Sunday, local clock) and
    hour_local (0-23 of the local departure)."""
    return trips.withColumn("day_type", day_type(F.col("departed_local"))).withColumn(
        "hour_local", F.hour("departed_local").cast("int")
    )


def ride_time_stats(trips: DataFrame) -> DataFrame:
    """Count and observed p50/p90 ride minutes per (trip, day_type, hour_local)."""
    return observed_percentiles(time_buckets(trips), BUCKET, "ride_minutes", P50_P90, count_name="trips").select(
        "trip", "day_type", "hour_local", "trips", "p50_minutes", "p90_minutes"
    )


def ride_minutes_histogram(trips: DataFrame, *also_by: str) -> DataFrame:
    """Rides per (trip, day_type, hour_local, ride_minutes): a bounded summary
    (minutes are rounded to 0.1 within the ride bounds) from which the exact
    statistics follow, also when it is kept by further columns."""
    return time_buckets(trips).groupBy(*BUCKET, "ride_minutes", *also_by).agg(F.count(F.lit(1)).alias("rides"))


def ride_time_stats_from_histogram(hist: DataFrame) -> DataFrame:
    """:func:`ride_time_stats` from :func:`ride_minutes_histogram` rows."""
    hist = hist.groupBy(*BUCKET, "ride_minutes").agg(F.sum("rides").alias("rides"))
    return percentiles_from_counts(hist, BUCKET, "ride_minutes", "rides", P50_P90, count_name="trips").select(
        "trip", "day_type", "hour_local", "trips", "p50_minutes", "p90_minutes"
    )


def ride_time_stats_approx(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Like :func:`ride_time_stats`, from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries across the shuffle; its rank error is at most n / accuracy.
    """
    b = time_buckets(trips)
    return b.groupBy(*BUCKET).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("ride_minutes", [0.5, 0.9], accuracy).alias("_p"),
    ).select(
        *BUCKET,
        "trips",
        F.col("_p")[0].alias("p50_minutes"),
        F.col("_p")[1].alias("p90_minutes"),
    )


def trip_summary(trips: DataFrame) -> DataFrame:
    """Count and observed median ride minutes per trip label."""
    return observed_percentiles(trips, ["trip"], "ride_minutes", {"p50_minutes": 0.5}, count_name="trips").select(
        "trip", "trips", "p50_minutes"
    )


def trip_summary_from_histogram(hist: DataFrame) -> DataFrame:
    """:func:`trip_summary` from :func:`ride_minutes_histogram` rows."""
    per_label = hist.groupBy("trip", "ride_minutes").agg(F.sum("rides").alias("rides"))
    return percentiles_from_counts(per_label, ["trip"], "ride_minutes", "rides", {"p50_minutes": 0.5}, count_name="trips")


def daily_ride_trend(trips: DataFrame) -> DataFrame:
    """Per trip and local service date: count, observed p50/p90 and mean minutes."""
    d = trips.withColumn("service_date", F.to_date("departed_local"))
    pct = observed_percentiles(d, ["trip", "service_date"], "ride_minutes", P50_P90, count_name="trips")
    mean = d.groupBy("trip", "service_date").agg(F.avg("ride_minutes").alias("mean_minutes"))
    return join_on_keys(pct, mean, ["trip", "service_date"]).select(
        "trip", "service_date", "trips", "p50_minutes", "p90_minutes", "mean_minutes"
    )


def ride_time_histogram(trips: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Trips per label in bins of ``width_minutes``: bin_start = width * floor(minutes / width)."""
    b = (F.floor(F.col("ride_minutes") / width_minutes) * width_minutes).cast("int")
    return trips.groupBy("trip", b.alias("bin_start_minutes")).agg(F.count(F.lit(1)).alias("trips"))


def slow_trips(trips: DataFrame, stats: DataFrame) -> DataFrame:
    """Rides strictly slower than their bucket's p90.

    ``stats`` has at most one row per (trip, day_type, hour). These are few
    values for all rides, so each is dealt over several tasks.
    """
    b = time_buckets(trips)
    j = join_on_hot_keys(b, stats.select(*BUCKET, "p90_minutes"), list(BUCKET), "departed_at")
    return j.where(F.col("ride_minutes") > F.col("p90_minutes")).select(
        "trip",
        "line",
        "direction",
        "vehicle",
        "departed_at",
        "ride_minutes",
        "p90_minutes",
        (F.col("ride_minutes") - F.col("p90_minutes")).alias("excess_minutes"),
    )


def trips_by_line(trips: DataFrame) -> DataFrame:
    """Per (trip, line, direction): count, distinct vehicles, p50/p90, min and max minutes."""
    keys = ["trip", "line", "direction"]
    pct = observed_percentiles(trips, keys, "ride_minutes", P50_P90)
    agg = trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("vehicle").alias("vehicles"),
        F.min("ride_minutes").alias("min_minutes"),
        F.max("ride_minutes").alias("max_minutes"),
    )
    return join_on_keys(agg, pct, keys).select(
        *keys, "trips", "vehicles", "p50_minutes", "p90_minutes", "min_minutes", "max_minutes"
    )


def zone_dwell_stats(visits: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per zone and local hour of entry: visits, single-sighting visits and
    observed p50/p90 of the minutes spent."""
    v = visits.select(
        "zone",
        F.hour(local_time("entered_at", tz)).cast("int").alias("hour_local"),
        ((F.unix_micros("left_at") - F.unix_micros("entered_at")) / 1e6 / 60).alias("dwell_minutes"),
        (F.col("entered_at") == F.col("left_at")).alias("_single"),
    )
    keys = ["zone", "hour_local"]
    pct = observed_percentiles(
        v, keys, "dwell_minutes", {"p50_dwell_minutes": 0.5, "p90_dwell_minutes": 0.9}, method="band"
    )
    agg = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("visits"), F.count(F.when(F.col("_single"), 1)).alias("single_sightings")
    )
    return join_on_keys(agg, pct, keys).select(
        *keys, "visits", "single_sightings", "p50_dwell_minutes", "p90_dwell_minutes"
    )
