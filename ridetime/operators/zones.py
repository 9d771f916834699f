"""Geofencing against circular zones.

Zones are checked in priority order. Each zone is listed under the cells of a
latitude-longitude grid that it touches; a reading looks up the one cell it
lies in and measures its distance only to the zones listed there, however many
zones there are.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.config import EARTH_RADIUS_M
from ridetime.functions import haversine_m

#: Smallest side of a grid cell, and most cells that a zone's radius spans (degrees of latitude).
CELL_DEGREES = 0.02
CELLS_PER_RADIUS = 8
#: Listed cells that are sent to every executor; more are joined by a shuffle.
BROADCAST_CELLS = 50_000


@dataclass(frozen=True)
class Zone:
    name: str
    lat: float
    lon: float
    radius_m: float
    priority: int = 0


def load_zones(zones: DataFrame) -> list[Zone]:
    """Zones in priority order (lowest number first, then name).

    Zones are configuration, drawn by people; the driver holds them all.
    """
    rows = (
        zones.select("name", "lat", "lon", "radius_m", "priority")
        .orderBy(F.col("priority").asc_nulls_last(), F.col("name"))
        .collect()
    )
    return [Zone(r["name"], float(r["lat"]), float(r["lon"]), float(r["radius_m"]), r["priority"]) for r in rows]


def as_zones(zones) -> list[Zone]:
    if isinstance(zones, DataFrame):
        return load_zones(zones)
    return list(zones)


def _cells_touched(zone: Zone, side: float) -> list[tuple[int, int]]:
    """Grid cells (row, column) that the zone's bounding box touches."""
    angle = zone.radius_m / EARTH_RADIUS_M
    high = math.degrees(angle) + 1e-9
    across = math.sin(angle) / max(math.cos(math.radians(zone.lat)), 1e-12) if angle < math.pi / 2 else 2.0
    wide = 180.0 if abs(zone.lat) + high >= 90 or across >= 1 else math.degrees(math.asin(across)) + 1e-9
    rows = range(math.floor((zone.lat - high) / side), math.floor((zone.lat + high) / side) + 1)
    columns = range(math.floor((zone.lon - wide) / side), math.floor((zone.lon + wide) / side) + 1)
    return [(row, column) for row in rows for column in columns]


def tag_zones(silver: DataFrame, zones) -> DataFrame:
    """Silver readings with ``zone``: the first zone within whose radius they
    lie (exactly on it counts), or null."""
    zs = as_zones(zones)
    side = max([CELL_DEGREES, *(math.degrees(z.radius_m / EARTH_RADIUS_M) / CELLS_PER_RADIUS for z in zs)])
    listed = defaultdict(list)
    for z in zs:
        for cell in _cells_touched(z, side):
            listed[cell].append({"name": z.name, "lat": z.lat, "lon": z.lon, "radius_m": z.radius_m})
    # Written as a constant, so that the planner knows how small it is.
    rows = json.dumps([{"_row": row, "_column": column, "_near": near} for (row, column), near in listed.items()])
    kind = "array<struct<_row: long, _column: long, _near: array<struct<name: string, lat: double, lon: double, radius_m: double>>>>"
    cells = silver.sparkSession.range(1).select(F.inline(F.from_json(F.lit(rows), kind)))
    if len(listed) <= BROADCAST_CELLS:
        cells = F.broadcast(cells)
    inside = F.filter("_near", lambda z: haversine_m(F.col("lat"), F.col("lon"), z["lat"], z["lon"]) <= z["radius_m"])
    return (
        silver.withColumn("_row", F.floor(F.col("lat") / side))
        .withColumn("_column", F.floor(F.col("lon") / side))
        .join(cells, ["_row", "_column"], "left")
        .select("line", "direction", "vehicle", "position_at", "lat", "lon", F.get(inside, F.lit(0))["name"].alias("zone"))
    )


def keep_in_zone(tagged: DataFrame) -> DataFrame:
    """Drop readings in no zone."""
    return tagged.where(F.col("zone").isNotNull())


def zone_distances(silver: DataFrame, zones) -> DataFrame:
    """Distance from every reading to every zone centre, with a containment flag.

    The zone list is a literal array expanded per reading by a generator, so
    the result is produced in one pass with no join.
    """
    zs = as_zones(zones)
    arr = F.array(
        *[
            F.struct(
                F.lit(z.name).alias("zone"),
                F.lit(z.lat).alias("zlat"),
                F.lit(z.lon).alias("zlon"),
                F.lit(z.radius_m).alias("radius_m"),
            )
            for z in zs
        ]
    )
    exploded = silver.select("line", "direction", "vehicle", "position_at", "lat", "lon", F.explode(arr).alias("z"))
    dist = haversine_m(F.col("lat"), F.col("lon"), F.col("z.zlat"), F.col("z.zlon"))
    return exploded.select(
        "line",
        "direction",
        "vehicle",
        "position_at",
        F.col("z.zone").alias("zone"),
        dist.alias("distance_m"),
        (dist <= F.col("z.radius_m")).alias("inside"),
    )
