"""Incremental maintenance equals a full rebuild."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridetime.operators import cleaning, trips, zones
from ridetime.plans import jobs
from ridetime.sources.catalog import ensure_database, fresh_table
from ridetime.sources.tables import landed_snapshots, read_table
from tests.builders import H, P, poll, snapshot, vehicle
from tests.oracle import spark_rows


def test_refresh_window_equals_full_trips(spark, sf001):
    ensure_database(spark, "window_test")
    full_stored = jobs.build_trips(spark, sf001, database="window_test")
    before = spark_rows(full_stored)
    snaps = landed_snapshots(spark, sf001)
    zs = zones.load_zones(read_table(spark, sf001, "zones"))
    all_trips = trips.detect_trips(cleaning.clean_positions(snaps), zs)
    lo, hi = all_trips.agg(F.min("departed_at"), F.max("departed_at")).collect()[0]
    start = lo + (hi - lo) / 3
    end = lo + 2 * (hi - lo) / 3
    got = jobs.refresh_trips_window(spark, sf001, start, end, database="window_test")
    want = all_trips.where((F.col("departed_at") >= F.lit(start)) & (F.col("departed_at") < F.lit(end)))
    assert spark_rows(got) == spark_rows(want)
    # The stored table is unchanged as a whole: inside rows were replaced by equal ones.
    after = fresh_table(spark, "window_test.trips").select(*full_stored.columns)
    assert spark_rows(after) == before


def test_daily_refresh_rerun_adds_no_bronze_rows(spark, sf001):
    first = spark_rows(jobs.daily_refresh(spark, sf001, database="refresh_test"))
    bronze = [t.name for t in spark.catalog.listTables("refresh_test") if t.name.startswith("bronze_")]
    assert len(bronze) == 1
    n = fresh_table(spark, f"refresh_test.{bronze[0]}").count()
    second = spark_rows(jobs.daily_refresh(spark, sf001, database="refresh_test"))
    assert fresh_table(spark, f"refresh_test.{bronze[0]}").count() == n
    assert first == second
    assert n == landed_snapshots(spark, sf001).count()


def ride(day: str, name: str, arrival: str, departure: str = "12:00:00"):
    """Two runs of a made-up vehicle that rides from home to the park."""
    stops = ((f"{day}T{departure}Z", H), (f"{day}T{arrival}Z", P))
    return [
        snapshot(at.replace("Z", "+00:00"), [poll([vehicle(p=name, ta=at, lat=lat, lon=lon)])], path=f"c/{name}/{at}.json.gz")
        for at, (lat, lon) in stops
    ]
