"""Properties checked against brute-force Python on the same rows."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridetime.functions import haversine_m
from ridetime.operators import cleaning, fleet, stats, trips, visits, zones
from ridetime.operators.percentiles import observed_percentiles
from ridetime.plans import jobs
from ridetime.sources.tables import landed_snapshots, read_table
from tests.oracle import spark_rows


def nearest_rank(values, p):
    s = sorted(values)
    k = math.ceil(Decimal(str(p)) * len(s))
    return s[k - 1]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(min_value=0, max_value=40).map(lambda x: x / 4)),
        min_size=1,
        max_size=60,
    )
)
def test_observed_percentiles_match_nearest_rank(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    want = {g: (len(vs), nearest_rank(vs, 0.5), nearest_rank(vs, 0.9)) for g, vs in groups.items()}
    for method, accuracy in (("histogram", 10_000), ("band", 10_000), ("band", 20)):
        out = observed_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, "n", method=method, accuracy=accuracy)
        got = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in out.collect()}
        assert got == want, method


def test_band_percentiles_on_a_hot_group(spark):
    rnd = random.Random(11)
    rows = [("hot", rnd.uniform(-100, 5000)) for _ in range(20000)] + [("cold", float(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = observed_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, "n", method="band", accuracy=50)
    got = {r["g"]: (r["n"], r["p50"], r["p90"], r["p99"]) for r in out.collect()}
    for g in ("hot", "cold"):
        vs = [v for k, v in rows if k == g]
        assert got[g] == (len(vs), nearest_rank(vs, 0.5), nearest_rank(vs, 0.9), nearest_rank(vs, 0.99))


def test_approx_percentiles_within_rank_error(spark):
    rnd = random.Random(7)
    rows = [("t", "weekday", 8, round(rnd.uniform(5, 120), 1)) for _ in range(5000)]
    t = spark.createDataFrame(rows, "trip string, day_type string, hour_local int, ride_minutes double")
    t = t.withColumn("departed_local", F.make_timestamp_ntz(F.lit(2024), F.lit(1), F.lit(5), F.lit(8), F.lit(0), F.lit(0)))
    r = stats.ride_time_stats_approx(t.drop("day_type", "hour_local")).collect()[0]
    values = sorted(x[3] for x in rows)
    n = len(values)
    for col, p in (("p50_minutes", 0.5), ("p90_minutes", 0.9)):
        v = r[col]
        k = math.ceil(p * n)
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert below <= k - 1 + 0.001 * n and at_or_below >= k - 0.001 * n


def test_distinct_vehicles_estimate_within_bounds(spark, sf01):
    silver = cleaning.clean_positions(landed_snapshots(spark, sf01))
    est = fleet.distinct_vehicles_approx(silver)
    exact = silver.groupBy(
        "line", "direction", F.to_date(F.convert_timezone(None, F.lit("America/Sao_Paulo"), "position_at")).alias("service_date")
    ).agg(F.count_distinct("vehicle").alias("exact"))
    j = est.join(exact, ["line", "direction", "service_date"], "full").collect()
    assert all(r["vehicles"] is not None and r["exact"] is not None for r in j)
    ok = [abs(r["vehicles"] - r["exact"]) <= 0.05 * r["exact"] + 1 for r in j]
    assert sum(ok) >= 0.95 * len(j)
    assert all(abs(r["vehicles"] - r["exact"]) <= 0.2 * r["exact"] + 1 for r in j)


def test_gps_jump_filter_finds_moved_readings(spark, sf001):
    silver = cleaning.clean_positions(landed_snapshots(spark, sf001))
    # Invented spikes: move some readings 50 km away so both legs are too fast.
    spiked = silver.withColumn(
        "lat", F.when(F.minute("position_at") % 7 == 3, F.col("lat") + 0.45).otherwise(F.col("lat"))
    )
    key = ("line", "direction", "vehicle", "position_at")
    got = {tuple(r[c] for c in key) for r in fleet.gps_jump_filter(spiked).collect()}
    rows = spiked.collect()
    tracks = {}
    for r in rows:
        tracks.setdefault((r["line"], r["direction"], r["vehicle"]), []).append(r)
    limit = 120 / 3.6

    def dist(a, b):
        lat1, lon1, lat2, lon2 = map(math.radians, (a["lat"], a["lon"], b["lat"], b["lon"]))
        h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * 6371000 * math.asin(math.sqrt(min(1.0, h)))

    def speed(a, b):
        return dist(a, b) / abs((a["position_at"] - b["position_at"]).total_seconds())

    for rs in tracks.values():
        rs.sort(key=lambda r: r["position_at"])
        for i, r in enumerate(rs):
            moved = r["position_at"].minute % 7 == 3
            # With fewer neighbours, alternating places do not tell which of them is wrong.
            surrounded = 2 <= i < len(rs) - 2
            if surrounded and (not moved or speed(r, rs[i - 1]) > limit and speed(r, rs[i + 1]) > limit):
                assert (tuple(r[c] for c in key) in got) != moved, (rs[max(0, i - 2) : i + 3], i)
    assert len(got) < len(rows)


@pytest.mark.parametrize("gap", [1, 30, 600])
def test_visit_form_of_trips_agrees_for_any_gap(spark, sf001, gap):
    silver = cleaning.clean_positions(landed_snapshots(spark, sf001))
    zs = zones.load_zones(read_table(spark, sf001, "zones"))
    in_zone = zones.keep_in_zone(zones.tag_zones(silver, zs))
    paired = visits.pair_visits(visits.zone_visits(visits.number_visits(visits.previous_sighting(in_zone), gap)))
    gap_s = F.unix_seconds("next_entered_at") - F.unix_seconds("left_at")
    via_visits = paired.where((F.col("next_zone") != F.col("zone")) & gap_s.between(300, 7200)).select(
        "line", "direction", "vehicle", F.col("left_at").alias("departed_at")
    )
    direct = trips.detect_trips(silver, zs).select("line", "direction", "vehicle", "departed_at")
    assert spark_rows(via_visits) == spark_rows(direct)


def test_distance_is_bounded(spark):
    df = spark.createDataFrame([(90.0, 0.0, -90.0, 180.0), (0.0, 0.0, 0.0, 180.0), (10.0, 10.0, 10.0, 10.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    half = math.pi * 6371000
    assert all(0 <= g <= half + 1e-6 for g in got)
    assert got[2] == 0.0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from ridetime.plans import jobs

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out.append((spark_rows(jobs.trip_summary(spark, sf001)), spark_rows(jobs.cleaning_funnel(spark, sf001))))
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_p50_never_exceeds_p90(spark, sf01):
    from ridetime.plans import jobs

    pairs = {
        "build_ride_stats": ("p50_minutes", "p90_minutes"),
        "ride_time_stats_approx": ("p50_minutes", "p90_minutes"),
        "daily_ride_trend": ("p50_minutes", "p90_minutes"),
        "trips_by_line": ("p50_minutes", "p90_minutes"),
        "reading_age_stats": ("p50_age_s", "p90_age_s"),
        "zone_dwell_stats": ("p50_dwell_minutes", "p90_dwell_minutes"),
        "collector_timing": ("p50_poll_span_s", "p90_poll_span_s"),
    }
    for name, (lo, hi) in pairs.items():
        df = getattr(jobs, name)(spark, sf01)
        assert df.count() > 0, name
        assert df.where(F.col(lo) > F.col(hi)).count() == 0, name


# Made-up tracks: one reading a minute; a mark other than "." lies some 50 km away,
# and equal marks lie together.
@pytest.mark.parametrize(
    ("track", "kept"),
    [
        ("......", "......"),
        ("..a...", "....."),
        ("..a.b..", "....."),
        ("..a.a..", "....."),
        ("..aa..", "...."),
        ("..ab..", "...."),
        ("a...", "a..."),
        (".a", ".a"),
    ],
)
def test_gps_jumps_are_removed_and_good_readings_stay(spark, track, kept):
    away = {".": 0.0, "a": 0.45, "b": -0.45}
    rows = [("1-10", 1, "v", mark, i, -23.5 + away[mark], -46.6) for i, mark in enumerate(track)]
    silver = spark.createDataFrame(rows, "line string, direction int, vehicle string, mark string, i int, lat double, lon double")
    # The track crosses midnight, where its windows are cut.
    silver = silver.withColumn("position_at", F.timestamp_seconds(F.lit(1704153480) + F.col("i") * 60)).drop("i")
    got = fleet.gps_jump_filter(silver).orderBy("position_at").collect()
    assert "".join(r["mark"] for r in got) == kept


def test_runs_are_repacked_with_registry_names(spark, sf001):
    landed = landed_snapshots(spark, sf001)
    packed = jobs.run_documents(spark, sf001)
    polls = packed.select("file_path", F.explode("lines").alias("p")).select("file_path", "p.*")
    codes = {r["code"]: (r["line"], r["direction"], r["sign_main"]) for r in jobs.resolve_watchlist(spark, sf001).collect()}
    want = landed.where("run_at is not null").select("file_path", F.explode("lines.code").alias("code"))
    assert polls.count() == want.where(F.col("code").isin(list(codes))).count() > 0
    for r in polls.select("code", "line", "direction", "sign_main").distinct().collect():
        assert codes[r["code"]] == (r["line"], r["direction"], r["sign_main"])


def test_refresh_over_landed_documents(spark, sf001):
    got = jobs.refresh_landed_documents(spark, sf001, database="landed_documents")
    assert spark_rows(got) == spark_rows(jobs.build_ride_stats(spark, sf001, database="landed_documents_check"))
