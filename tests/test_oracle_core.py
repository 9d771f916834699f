"""Silver, zones, visits, trips and statistics agree with their reference SQL."""

from __future__ import annotations

import os

import pytest

from ridetime.operators import cleaning_sql, trips_sql
from ridetime.plans import jobs
from tests.oracle import assert_same, duck

CASES = [
    ("flatten_positions", cleaning_sql.FLATTENED_READINGS_SQL),
    ("build_silver", cleaning_sql.SILVER_ROWS_SQL),
    ("cleaning_funnel", cleaning_sql.CLEANING_FUNNEL_SQL),
    ("rejected_positions", cleaning_sql.REJECTED_READINGS_SQL),
    ("tag_zones", trips_sql.TAGGED_READINGS_SQL),
    ("zone_distances", trips_sql.ZONE_DISTANCES_SQL),
    ("build_trips", trips_sql.TRIP_ROWS_SQL),
    ("rejected_trip_pairs", trips_sql.REJECTED_TRIP_PAIRS_SQL),
    ("build_ride_stats", trips_sql.RIDE_TIME_STATS_SQL),
    ("trip_summary", trips_sql.TRIP_SUMMARY_SQL),
    ("ride_time_stats_approx", trips_sql.RIDE_TIME_STATS_SQL),
    ("daily_ride_trend", trips_sql.DAILY_RIDE_TREND_SQL),
    ("ride_time_histogram", trips_sql.RIDE_TIME_HISTOGRAM_SQL),
    ("slow_trips", trips_sql.SLOW_TRIPS_SQL),
    ("trips_by_line", trips_sql.TRIPS_BY_LINE_SQL),
    ("trip_funnel", trips_sql.TRIP_FUNNEL_SQL),
    ("estimate_backtest", trips_sql.ESTIMATE_BACKTEST_SQL),
    ("direct_ride_stats", trips_sql.DIRECT_RIDE_STATS_SQL),
    ("live_arrivals", trips_sql.LIVE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, name, sql, scale):
    folder = os.path.join(data_dir, scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, duck(folder), sql)
