"""Small invented inputs for the tests.

All values here are made up for the tests: line names, vehicle ids, feed
addresses, zones and times do not describe any real service.
"""

from __future__ import annotations

import datetime as dt

from ridetime.schemas import LANDED_SNAPSHOT

UTC = dt.timezone.utc

# Invented zones: H and P centres 8 km apart; O lies in neither.
HOME = ("home", -23.65, -46.70, 1000.0, 1)
PARK = ("park", -23.5874, -46.6576, 1500.0, 2)
H = (-23.65, -46.70)
P = (-23.5874, -46.6576)
O = (-23.62, -46.68)


def vehicle(p="10000", ta="2024-01-05T11:59:30Z", lat=H[0], lon=H[1], a=True):
    return {"p": p, "a": a, "ta": ta, "py": lat, "px": lon}


def poll(vs=None, line="L0-10", direction=1, code=1001, error=None, response=True, requested_at=None):
    return {
        "line": line,
        "direction": direction,
        "code": code,
        "sign_main": "North",
        "sign_secondary": "South",
        "requested_at": requested_at,
        "error": error,
        "response": ({"hr": "09:00", "vs": vs} if response else None),
    }


def snapshot(run_at="2024-01-05T12:00:00+00:00", lines=(), path=None, source="fixture", modified_at=None):
    path = path or f"c0/dt=2024-01-05/hour=12/positions_{run_at[:19].replace('-', '').replace(':', '')}Z.json.gz"
    modified_at = modified_at or dt.datetime(2024, 1, 6, tzinfo=UTC)
    return (path, modified_at, run_at, source, list(lines) if lines is not None else None)


def snapshots_df(spark, rows):
    return spark.createDataFrame(rows, LANDED_SNAPSHOT)


def zones_df(spark, zones=(HOME, PARK)):
    return spark.createDataFrame(list(zones), "name string, lat double, lon double, radius_m double, priority int")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
