"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetime.config import EARTH_RADIUS_M


def _c(x) -> Column:
    """Column as given; a string names a column; a number is a literal."""
    if isinstance(x, Column):
        return x
    return F.col(x) if isinstance(x, str) else F.lit(x)


def haversine_m(lat, lon, lat0, lon0, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between (lat, lon) and (lat0, lon0), degrees.

    The haversine term is clamped to 1 so rounding can never push ``asin``
    out of its domain; a null coordinate gives a null distance.
    """
    lat, lon, lat0, lon0 = _c(lat), _c(lon), _c(lat0), _c(lon0)
    h = F.pow(F.sin(F.radians(lat - lat0) / 2), 2) + F.cos(F.radians(lat0)) * F.cos(
        F.radians(lat)
    ) * F.pow(F.sin(F.radians(lon - lon0) / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(h))
