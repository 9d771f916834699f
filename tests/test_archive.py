"""The hourly archive holds every document once, unchanged, late ones too."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridetime.operators import detours, trips
from ridetime.operators.cleaning import clean_positions
from ridetime.plans.archive import archive_snapshots, archived_hours
from ridetime.sources.catalog import ensure_database, fresh_table
from ridetime.sources.tables import landed_snapshots
from tests.builders import H, O, P, poll, snapshot, snapshots_df, ts, vehicle, zones_df
from tests.oracle import spark_rows


def test_late_documents_join_their_hour(spark, sf001):
    ensure_database(spark, "archive_test")
    landed = landed_snapshots(spark, sf001)
    late = F.crc32(F.col("file_path").cast("binary")) % 5 == 0
    made = [snapshot("not a time", None, "a/x.json.gz"), snapshot("2031-01-05T23:10:00-03:00", [poll()], "a/y.json.gz")]
    archive_snapshots(landed.where(~late), "archive_test.hours")
    before = set(fresh_table(spark, "archive_test.hours").inputFiles())
    every = landed.unionByName(snapshots_df(spark, made))
    got = archive_snapshots(snapshots_df(spark, made), "archive_test.hours")
    # Written anew: the part of documents without a run time, and one hour.
    after = set(got.inputFiles())
    assert len(before - after) == 1 and len(after - before) == 2
    for _ in range(2):
        got = archive_snapshots(every, "archive_test.hours")
        assert spark_rows(got.select(*every.columns)) == spark_rows(every)
    assert spark_rows(clean_positions(got.select(*every.columns))) == spark_rows(clean_positions(every))
    hours = {(str(r.dt), r.hour): r.documents for r in archived_hours(got).collect()}
    assert hours[("2031-01-06", 2)] == 1 and hours[("None", None)] >= 1 and sum(hours.values()) == every.count()


def test_rides_with_a_turn_are_indirect(spark):
    """Made-up vehicles: one turns round on the way, one shares an id that is null."""

    def seen(name, at, where, direction=1, line="L0-10"):
        return snapshot(f"2024-01-05T{at}+00:00", [poll([vehicle(p=name, ta=f"2024-01-05T{at}Z", lat=where[0], lon=where[1])], line=line, direction=direction)], f"c/{name}{at}{direction}.json.gz")

    runs = []
    for name, way in (("turned", 2), ("straight", 1), (None, 2)):
        runs += [seen(name, "12:50:00", H), seen(name, "13:05:00", O, way), seen(name, "13:30:00", P)]
    runs += [seen("edge", "12:50:00", H), seen("edge", "12:50:00", O, 2), seen("edge", "13:30:00", P), seen("edge", "13:30:00", O, 2)]
    silver = clean_positions(snapshots_df(spark, runs))
    rides = trips.detect_trips(silver, zones_df(spark))
    indirect = detours.indirect_rides(rides, silver)
    assert [(r.vehicle, r.departed_at) for r in indirect.collect()] == [("turned", ts("2024-01-05T12:50:00Z").replace(tzinfo=None))]
    assert [tuple(r)[3:] for r in detours.direct_ride_stats(rides, indirect).collect()] == [(4, 3, 40.0, 40.0)]
