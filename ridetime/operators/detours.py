"""Rides during which the bus turned round or served another line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import TRACK
from ridetime.operators.joins import join_on_keys
from ridetime.operators.stats import BUCKET, ride_minutes_histogram, ride_time_stats_from_histogram

RIDE = [*TRACK, "departed_at"]


def indirect_rides(trips: DataFrame, silver: DataFrame) -> DataFrame:
    """Rides between whose ends the same vehicle was seen on another line or
    direction. A null vehicle is no other vehicle's, so its rides are direct.

    Rides and readings meet by vehicle and hour; a ride looks at the few hours
    it spans, and a vehicle's history is never compared as a whole.
    """
    hour = lambda at: F.floor(F.unix_seconds(at) / 3600)
    rides = trips.where(F.col("vehicle").isNotNull()).withColumn("_hour", F.explode(F.sequence(hour("departed_at"), hour("arrived_at"))))
    seen = silver.select(F.col("vehicle").alias("_vehicle"), F.col("line").alias("_line"), F.col("direction").alias("_direction"), F.col("position_at").alias("_at"))
    elsewhere = ~(F.col("line").eqNullSafe(F.col("_line")) & F.col("direction").eqNullSafe(F.col("_direction")))
    during = (F.col("_at") > F.col("departed_at")) & (F.col("_at") < F.col("arrived_at"))
    met = (F.col("vehicle") == F.col("_vehicle")) & (F.col("_hour") == hour("_at")) & during & elsewhere
    return rides.join(seen, met, "left_semi").drop("_hour").dropDuplicates(RIDE)


def direct_ride_stats(trips: DataFrame, indirect: DataFrame) -> DataFrame:
    """Per (trip, day_type, hour_local): all rides, the direct ones, and the
    observed p50 and p90 minutes of the direct ones (null without any)."""
    direct = join_on_keys(trips, indirect.select(*RIDE), RIDE, "left_anti")
    rides = ride_minutes_histogram(trips).groupBy(*BUCKET).agg(F.sum("rides").alias("trips"))
    stats = ride_time_stats_from_histogram(ride_minutes_histogram(direct)).withColumnRenamed("trips", "direct_trips")
    return join_on_keys(rides, stats, BUCKET, "left").select(
        *BUCKET, "trips", F.coalesce("direct_trips", F.lit(0)).alias("direct_trips"), "p50_minutes", "p90_minutes"
    )
