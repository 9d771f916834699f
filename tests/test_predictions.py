"""Backtests of published ride times, and arrivals of buses under way."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ridetime.operators import backtest, live, zones
from ridetime.operators.cleaning import clean_positions
from ridetime.schemas import TRIP_COLUMNS
from tests.builders import H, O, P, poll, snapshot, snapshots_df, ts, vehicle, zones_df

TRIPS = (
    "trip string, line string, direction int, vehicle string, departed_at timestamp, arrived_at timestamp, "
    "ride_minutes double, departed_local timestamp_ntz"
)


def random_rides(count: int, days: int) -> list[tuple]:
    """Made-up rides, some across midnight, many at the same second."""
    rng, start = random.Random(4), ts("2024-03-01T22:00:00Z")
    rows = []
    for _ in range(count):
        departed = start + dt.timedelta(days=rng.randrange(days), minutes=rng.randrange(0, 180, 6))
        minutes = rng.choice([6.0, 12.0, 18.0, 30.0, 90.0])
        local = (departed - dt.timedelta(hours=3)).replace(tzinfo=None)
        rows.append((rng.choice("xy"), None, 1, "v", departed, departed + dt.timedelta(minutes=minutes), minutes, local))
    return rows


def judged_one_by_one(rides: list[tuple]) -> dict:
    bucket = lambda r: (r[0], "weekend" if r[7].isoweekday() > 5 else "weekday", r[7].hour)
    out: dict = {}
    for r in rides:
        known = sorted(h[6] for h in rides if bucket(h) == bucket(r) and h[5] <= r[4])
        row = out.setdefault(bucket(r), [0, 0, 0.0, 0])
        row[0] += 1
        if known:
            row[1] += 1
            row[2] += abs(r[6] - known[-(-len(known) // 2) - 1])
            row[3] += r[6] <= known[-(-9 * len(known) // 10) - 1]
    return {k: (n, j, round(e / j, 6) if j else None, round(w / j, 6) if j else None) for k, (n, j, e, w) in out.items()}


@pytest.mark.parametrize("block", [256, 3])
def test_backtest_judges_by_what_was_known(spark, monkeypatch, block):
    monkeypatch.setattr(backtest, "BLOCK_RIDES", block)
    rides = random_rides(500, 9)
    got = {tuple(r)[:3]: tuple(x if x is None else round(x, 6) for x in tuple(r)[3:]) for r in backtest.estimate_backtest(spark.createDataFrame(rides, TRIPS)).collect()}
    assert got == judged_one_by_one(rides)
    assert list(TRIP_COLUMNS) == spark.createDataFrame([], TRIPS).columns


def test_backtest_without_history(spark):
    """Rides that nothing preceded are counted but not judged."""
    rides = spark.createDataFrame(random_rides(1, 1), TRIPS)
    assert [tuple(r)[3:] for r in backtest.estimate_backtest(rides).collect()] == [(1, 0, None, None)]
    assert backtest.estimate_backtest(rides.limit(0)).count() == 0


def track(name: str, line: str | None, *stops: tuple[str, tuple[float, float]]) -> list:
    """One run per reading of a made-up vehicle, fetched half a minute later."""
    out = []
    for at, (lat, lon) in stops:
        run = (ts(at) + dt.timedelta(seconds=30)).isoformat()
        seen = vehicle(p=name, ta=at, lat=lat, lon=lon)
        out.append(snapshot(run, [poll([seen], line=line)], path=f"c/{name}-{at}.json.gz"))
    return out


def arrivals(spark, runs: list, as_of: str) -> list[tuple]:
    known = [r for r in runs if ts(r[2]) <= ts(as_of)]
    tagged = zones.tag_zones(clean_positions(snapshots_df(spark, known)), zones_df(spark))
    return sorted(tuple(r) for r in live.live_arrivals(tagged, ts(as_of)).collect())


def test_only_buses_between_zones_are_under_way(spark):
    ride = lambda day, name, minutes: track(name, "L0-10", (f"{day}T12:00:00Z", H), (f"{day}T12:{minutes}:00Z", P))
    runs = ride("2024-01-03", "a", 20) + ride("2024-01-04", "b", 30)
    runs += track("moving", "L0-10", ("2024-01-05T12:10:00Z", H), ("2024-01-05T12:25:00Z", O))
    runs += track("silent", "L0-10", ("2024-01-05T12:10:00Z", H), ("2024-01-05T12:20:00Z", O))
    runs += track("inside", "L0-10", ("2024-01-05T12:24:00Z", O), ("2024-01-05T12:26:00Z", H))
    runs += track("other line", None, ("2024-01-05T12:10:00Z", H), ("2024-01-05T12:26:00Z", O))
    runs += track("long ago", "L0-10", ("2024-01-05T10:10:00Z", H), ("2024-01-05T12:26:00Z", O))
    minutes = lambda n: dt.datetime(2024, 1, 5, 12, 10) + dt.timedelta(minutes=n)
    now = arrivals(spark, runs, "2024-01-05T12:28:00Z")
    assert now == [("L0-10", 1, "moving", "home_to_park", minutes(0), minutes(20), minutes(30))]
    # The same question for the day before, when one ride was known and b was on its way.
    runs += track("b", "L0-10", ("2024-01-04T12:08:00Z", O))
    then = arrivals(spark, runs, "2024-01-04T12:10:00Z")
    noon = dt.datetime(2024, 1, 4, 12)
    assert then == [("L0-10", 1, "b", "home_to_park", noon, noon + dt.timedelta(minutes=20), noon + dt.timedelta(minutes=20))]
