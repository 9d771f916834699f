"""Visits and zone membership against walks over small made-up tracks."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ridetime.operators import visits, zones
from ridetime.operators.stats import zone_dwell_stats

NOON = dt.datetime(2024, 5, 6, 12, tzinfo=dt.timezone.utc)
SCHEMA = "line string, direction int, vehicle string, position_at timestamp, zone string"


def sightings() -> list[tuple]:
    """Made-up sightings of six vehicles over three days."""
    rng = random.Random(4)
    rows = []
    for vehicle in range(6):
        at = NOON
        for _ in range(60):
            at += dt.timedelta(minutes=rng.choice([1, 2, 29, 30, 31, 90]), seconds=rng.choice([0, 0, 1]))
            rows.append(("10-1", 1, f"v{vehicle}", at, rng.choice(["home", "home", "park"])))
    return rows


def walked(rows: list[tuple]) -> list[tuple]:
    """Every visit (vehicle, number, zone, first, last): a sighting goes on with
    the visit before it in the same zone and at most 30 minutes later."""
    found: list[list] = []
    for _, _, vehicle, at, zone in sorted(rows, key=lambda r: (r[2], r[3])):
        last = found[-1] if found and found[-1][0] == vehicle else None
        if last and last[2] == zone and at - last[4] <= dt.timedelta(minutes=30):
            last[4] = at
        else:
            found.append([vehicle, last[1] + 1 if last else 1, zone, at, at])
    return [tuple(v) for v in found]


def aware(t: dt.datetime | None) -> dt.datetime | None:
    return None if t is None else t.astimezone(dt.timezone.utc)


@pytest.fixture(scope="module")
def numbered(spark):
    return visits.number_visits(visits.previous_sighting(spark.createDataFrame(sightings(), SCHEMA)))


def test_visits_follow_the_walk(numbered):
    got = [(r.vehicle, r.visit_id, r.zone, aware(r.entered_at), aware(r.left_at)) for r in visits.zone_visits(numbered).collect()]
    assert sorted(got) == walked(sightings())


def test_each_visit_knows_the_next_one(numbered):
    want = walked(sightings())
    following = {a[:2]: (b[2], b[3]) for a, b in zip(want, want[1:]) if a[0] == b[0]}
    rows = visits.pair_visits(visits.zone_visits(numbered)).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert (r.next_zone, aware(r.next_entered_at)) == following.get((r.vehicle, r.visit_id), (None, None))


def test_previous_sighting_is_the_one_before(spark):
    rows = sorted(sightings(), key=lambda r: (r[2], r[3]))
    before = {b[2:4]: (a[4], a[3]) for a, b in zip(rows, rows[1:]) if a[2] == b[2]}
    for r in visits.previous_sighting(spark.createDataFrame(rows, SCHEMA)).collect():
        assert (r.prev_zone, aware(r.prev_at)) == before.get((r.vehicle, aware(r.position_at)), (None, None))


def test_dwell_counts_every_visit(numbered):
    got = {(r.zone, r.hour_local): r for r in zone_dwell_stats(visits.zone_visits(numbered)).collect()}
    groups: dict[tuple, list[float]] = {}
    for _, _, zone, entered, left in walked(sightings()):
        groups.setdefault((zone, (entered - dt.timedelta(hours=3)).hour), []).append((left - entered).total_seconds() / 60)
    assert got.keys() == groups.keys()
    for key, minutes in groups.items():
        minutes.sort()
        assert (got[key].visits, got[key].single_sightings) == (len(minutes), minutes.count(0))
        assert got[key].p50_dwell_minutes == pytest.approx(minutes[-(-len(minutes) // 2) - 1])


def test_a_thousand_zones_follow_priority(spark):
    """Made-up circles, many of them overlapping; one reading lies exactly on a radius."""
    from ridetime.functions import haversine_m

    rng = random.Random(9)
    places = [(rng.uniform(-23.7, -23.4), rng.uniform(-46.8, -46.5)) for _ in range(500)]
    edge = spark.range(1).select(haversine_m(places[0][0], places[0][1], -23.55, -46.65)).first()[0]
    many = [zones.Zone("edge", -23.55, -46.65, edge, 0)]
    many += [zones.Zone(f"z{i}", rng.uniform(-23.7, -23.4), rng.uniform(-46.8, -46.5), rng.uniform(50, 4000), i) for i in range(1, 1000)]
    rows = [("l", 1, str(i), NOON, lat, lon) for i, (lat, lon) in enumerate(places)]
    silver = spark.createDataFrame(rows, "line string, direction int, vehicle string, position_at timestamp, lat double, lon double")
    got = {int(r.vehicle): r.zone for r in zones.tag_zones(silver, many).collect()}
    inside: dict[int, str] = {}
    for r in zones.zone_distances(silver, many).where("inside").collect():
        i, best = int(r.vehicle), inside.get(int(r.vehicle))
        rank = [z.name for z in many].index
        inside[i] = r.zone if best is None or rank(r.zone) < rank(best) else best
    assert got == {i: inside.get(i) for i in range(500)}
    assert got[0] == "edge"
