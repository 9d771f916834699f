"""Physical plans: no Python in the core jobs, filters reach the scan, and
trip detection adds a single exchange on the track."""

from __future__ import annotations

from ridetime.operators import cleaning, fleet, monitoring, stats, trips, zones
from ridetime.sources.tables import landed_snapshots, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_run_without_python(spark, sf001):
    snaps = landed_snapshots(spark, sf001)
    silver = cleaning.clean_positions(snaps)
    t = trips.detect_trips(silver, zones.load_zones(read_table(spark, sf001, "zones")))
    for df in (silver, t, stats.ride_time_stats(t), monitoring.feed_health_hourly(snaps)):
        text = plan(df)
        assert "PythonUDF" not in text and "EvalPython" not in text and "MapInPandas" not in text


def test_filters_and_columns_reach_the_scan(spark, sf001):
    snaps = landed_snapshots(spark, sf001)
    text = plan(cleaning.clean_positions(snaps))
    assert "StringEndsWith(file_path,.json.gz)" in text
    assert "modified_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_trips_shuffle_by_track_and_day(spark, sf001, scratch):
    """Readings are exchanged once, by (track, day); the two other exchanges
    carry one edge row per track-day. No exchange is by the bare track."""
    path = scratch + "/plan_silver"
    cleaning.clean_positions(landed_snapshots(spark, sf001)).write.mode("overwrite").parquet(path)
    t = trips.detect_trips(spark.read.parquet(path), zones.load_zones(read_table(spark, sf001, "zones")))
    exchanges = [ln for ln in plan(t).splitlines() if "Exchange hashpartitioning" in ln]
    assert len(exchanges) == 3
    assert all("_seq_key" in ln for ln in exchanges)
    assert sum("_seq_day" in ln for ln in exchanges) == 2


def test_jump_filter_walks_each_track_once(spark, sf001, scratch):
    """Readings are exchanged once; the other exchanges carry one row per track-day."""
    path = scratch + "/plan_jumps"
    cleaning.clean_positions(landed_snapshots(spark, sf001)).write.mode("overwrite").parquet(path)
    exchanges = [ln for ln in plan(fleet.gps_jump_filter(spark.read.parquet(path))).splitlines() if "Exchange hashpartitioning" in ln]
    # Before it is run, the plan shows the reused exchange of the readings twice.
    assert len(exchanges) <= 4
