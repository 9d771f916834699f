"""Hand-worked boundary cases of cleaning, visits, trips, distance and runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridetime.functions import haversine_m
from ridetime.operators import cleaning, monitoring, stats, visits, zones
from ridetime.operators.trips import detect_trips
from ridetime.schemas import SILVER_COLUMNS
from tests.builders import H, HOME, O, P, poll, snapshot, snapshots_df, vehicle, zones_df

RUN = "2024-01-05T12:00:00+00:00"


def silver_of(spark, vs_list, run_at=RUN, **poll_kw):
    rows = [snapshot(run_at, [poll(vs_list, **poll_kw)])]
    return cleaning.clean_positions(snapshots_df(spark, rows))


@pytest.mark.parametrize(
    "ta,kept",
    [
        ("2024-01-05T11:55:00Z", True),
        ("2024-01-05T12:01:00Z", True),
        ("2024-01-05T11:54:59Z", False),
        ("2024-01-05T12:01:01Z", False),
        (None, False),
        ("junk", False),
        ("2024-01-05T08:59:30-03:00", True),
    ],
)
def test_freshness_bounds_are_inclusive(spark, ta, kept):
    assert silver_of(spark, [vehicle(ta=ta)]).count() == (1 if kept else 0)


@pytest.mark.parametrize(
    "lat,lon,kept",
    [(-24.1, -46.3, True), (-24.1001, -46.7, False), (0.0, 0.0, False), (None, -46.7, False), (-23.3, -47.0, True)],
)
def test_box_bounds_are_inclusive(spark, lat, lon, kept):
    assert silver_of(spark, [vehicle(lat=lat, lon=lon)]).count() == (1 if kept else 0)


def test_failed_poll_is_dropped_but_counted_raw(spark):
    snaps = snapshots_df(spark, [snapshot(RUN, [poll([vehicle()], error="TimeoutError: timed out")])])
    funnel = cleaning.cleaning_funnel(snaps).collect()[0]
    assert (funnel["raw"], funnel["ok_polls"], funnel["silver"]) == (1, 0, 0)
    reasons = [r["reason"] for r in cleaning.rejected_positions(snaps).collect()]
    assert reasons == ["failed_poll"]


def test_empty_and_null_arrays_give_no_rows(spark):
    rows = [
        snapshot(RUN, [poll(None, response=False)]),
        snapshot("2024-01-05T12:01:00+00:00", [poll(None)]),
        snapshot("2024-01-05T12:02:00+00:00", [poll([])]),
        snapshot("2024-01-05T12:03:00+00:00", None),
        snapshot("2024-01-05T12:04:00+00:00", []),
    ]
    assert cleaning.flatten_positions(snapshots_df(spark, rows)).count() == 0


def test_dedup_keeps_earliest_valid_run(spark):
    later = "2024-01-05T12:01:00+00:00"
    rows = [
        snapshot(RUN, [poll([vehicle(ta="2024-01-05T11:59:30Z"), vehicle(ta="2024-01-05T12:01:30Z")])]),
        snapshot(later, [poll([vehicle(ta="2024-01-05T11:59:30Z"), vehicle(ta="2024-01-05T12:01:30Z")])]),
    ]
    snaps = snapshots_df(spark, rows)
    got = {(r["position_at"].isoformat(), r["run_at"].minute) for r in cleaning.clean_positions(snaps).collect()}
    # 11:59:30 from the 12:00 run; 12:01:30 is ahead of 12:00 (by 90 s) and enters through 12:01.
    assert len(got) == 2
    assert {m for _, m in got} == {0, 1}
    rejected = sorted(r["reason"] for r in cleaning.rejected_positions(snaps).collect())
    assert rejected == ["ahead", "duplicate"]


def test_same_reading_in_both_directions_is_two_rows(spark):
    rows = [snapshot(RUN, [poll([vehicle()], direction=1), poll([vehicle()], direction=2, code=1002)])]
    assert cleaning.clean_positions(snapshots_df(spark, rows)).count() == 2


def test_two_gps_times_are_two_rows(spark):
    vs = [vehicle(ta="2024-01-05T11:59:10Z"), vehicle(ta="2024-01-05T11:59:40Z")]
    assert silver_of(spark, vs).count() == 2


# --- visits and trips -------------------------------------------------------------

BASE = dt.datetime(2024, 1, 5, 12, 0, 0)


def track(spark, sightings, direction=1):
    """Silver rows of one track from (place, minutes after 12:00) pairs."""
    rows = []
    for place, minutes in sightings:
        at = BASE + dt.timedelta(seconds=round(minutes * 60))
        rows.append(("L0-10", direction, 1001, "10000", True, at, place[0], place[1], at, "f"))
    schema = (
        "line string, direction int, line_code int, vehicle string, accessible boolean, position_at timestamp, "
        "lat double, lon double, run_at timestamp, source_file string"
    )
    return spark.createDataFrame(rows, schema).select(*SILVER_COLUMNS)


CASES = [
    ([(H, 0), (H, 2), (O, 10), (P, 20), (P, 22)], 2, [("home_to_park", 18.0)]),
    ([(H, 0), (P, 5)], 2, [("home_to_park", 5.0)]),
    ([(H, 0), (P, 4 + 59 / 60)], 2, []),
    ([(H, 0), (P, 5 + 3 / 60)], 2, [("home_to_park", 5.1)]),
    ([(H, 0), (P, 120)], 2, [("home_to_park", 120.0)]),
    ([(H, 0), (P, 120 + 1 / 60)], 2, []),
    ([(H, 0), (H, 30)], 1, []),
    ([(H, 0), (H, 30 + 1 / 60)], 2, []),
    ([(H, 0), (O, 10), (H, 20), (P, 40)], 2, [("home_to_park", 20.0)]),
    ([(H, 0), (H, 40), (P, 60)], 3, [("home_to_park", 20.0)]),
    ([(H, 0), (P, 2), (P, 20)], 2, []),
    ([(H, 0), (P, 20), (P, 25), (H, 50)], 3, [("home_to_park", 20.0), ("park_to_home", 25.0)]),
]


@pytest.mark.parametrize("sightings,n_visits,expected", CASES)
def test_visits_and_trips(spark, sightings, n_visits, expected):
    silver = track(spark, sightings)
    zs = zones.load_zones(zones_df(spark))
    got = sorted((r["trip"], r["ride_minutes"]) for r in detect_trips(silver, zs).collect())
    assert got == expected
    in_zone = zones.keep_in_zone(zones.tag_zones(silver, zs))
    v = visits.zone_visits(visits.number_visits(visits.previous_sighting(in_zone)))
    assert v.count() == n_visits
    # The visit form agrees with the single-lead form.
    paired = visits.pair_visits(v)
    gap = F.unix_seconds("next_entered_at") - F.unix_seconds("left_at")
    via_visits = paired.where((F.col("next_zone") != F.col("zone")) & gap.between(300, 7200)).count()
    assert via_visits == len(expected)


def test_two_directions_are_two_tracks(spark):
    silver = track(spark, [(H, 0)], direction=1).unionByName(track(spark, [(P, 20)], direction=2))
    assert detect_trips(silver, zones_df(spark)).count() == 0


# --- distance, zones and statistics ----------------------------------------------


def test_haversine_reference_values(spark):
    row = spark.range(1).select(
        haversine_m(0.0, 0.0, 1.0, 0.0).alias("deg"),
        haversine_m(H[0], H[1], P[0], P[1]).alias("hp"),
        haversine_m(-23.642, -46.70, H[0], H[1]).alias("inside"),
        haversine_m(-23.641, -46.70, H[0], H[1]).alias("outside"),
    ).collect()[0]
    assert round(row["deg"], 2) == 111194.93
    assert round(row["hp"], 2) == 8192.24
    assert round(row["inside"], 2) == 889.56
    assert round(row["outside"], 2) == 1000.75


def test_first_zone_wins_where_zones_overlap(spark):
    overlapping = [HOME, ("big", H[0], H[1], 5000.0, 2)]
    silver = track(spark, [(H, 0)])
    tagged = zones.tag_zones(silver, zones_df(spark, overlapping)).collect()
    assert tagged[0]["zone"] == "home"
    swapped = [("big", H[0], H[1], 5000.0, 1), ("home", H[0], H[1], 1000.0, 2)]
    assert zones.tag_zones(silver, zones_df(spark, swapped)).collect()[0]["zone"] == "big"


def test_saturday_utc_is_friday_local(spark):
    departed = dt.datetime(2024, 1, 6, 2, 30)
    rows = [("home_to_park", "L0-10", 1, "v", departed, departed + dt.timedelta(minutes=20), 20.0)]
    trips = spark.createDataFrame(
        rows, "trip string, line string, direction int, vehicle string, departed_at timestamp, "
        "arrived_at timestamp, ride_minutes double"
    ).withColumn("departed_local", F.convert_timezone(None, F.lit("America/Sao_Paulo"), "departed_at"))
    r = stats.ride_time_stats(trips).collect()[0]
    assert (r["day_type"], r["hour_local"]) == ("weekday", 23)


def test_observed_percentiles_of_four_rides(spark):
    t0 = dt.datetime(2024, 1, 5, 12)
    rows = [("home_to_park", "L0-10", 1, "v", t0, t0, float(m)) for m in (10, 20, 30, 40)]
    trips = spark.createDataFrame(
        rows, "trip string, line string, direction int, vehicle string, departed_at timestamp, "
        "arrived_at timestamp, ride_minutes double"
    ).withColumn("departed_local", F.col("departed_at").cast("timestamp_ntz"))
    r = stats.ride_time_stats(trips).collect()[0]
    assert (r["trips"], r["p50_minutes"], r["p90_minutes"]) == (4, 20.0, 40.0)


# --- runs --------------------------------------------------------------------------


def test_run_health(spark):
    rows = [
        snapshot(RUN, [poll([vehicle()]), poll(None, direction=2, error="TimeoutError: timed out", response=False)]),
        snapshot("2024-01-05T12:01:00+00:00", [poll(None, error="URLError: x", response=False)]),
        snapshot("2024-01-05T12:02:00+00:00", []),
        snapshot("2024-01-05T12:03:00+00:00", [poll(None, response=False)]),
    ]
    got = {
        r["run_at"].minute: (r["lines"], r["vehicles"], r["failed"], r["status"])
        for r in monitoring.collector_run_report(snapshots_df(spark, rows)).collect()
    }
    assert got == {0: (2, 1, 1, "ok"), 1: (1, 0, 1, "fail"), 2: (0, 0, 0, "ok"), 3: (1, 0, 0, "ok")}


def test_truncated_document_is_unreadable(spark):
    rows = [snapshot(RUN, None, path="c0/x.json.gz", source=None)]
    rows[0] = (rows[0][0], rows[0][1], None, None, None)
    got = monitoring.unreadable_snapshots(snapshots_df(spark, rows)).collect()
    assert [r["reason"] for r in got] == ["no_payload"]
    assert cleaning.flatten_positions(snapshots_df(spark, rows)).count() == 0

