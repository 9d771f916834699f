"""Default parameters of the jobs. Every operator takes them as arguments."""

from __future__ import annotations

from dataclasses import dataclass

# Service-area bounding box, degrees, inclusive.
LAT_MIN, LAT_MAX = -24.1, -23.3
LON_MIN, LON_MAX = -47.0, -46.3

# A GPS reading is fresh when it lies in [run_at - 5 min, run_at + 1 min].
MAX_AGE_MINUTES = 5
MAX_AHEAD_MINUTES = 1

# A plausible ride lasts 5 to 120 minutes, bounds inclusive, in seconds.
MIN_RIDE_SECONDS = 300
MAX_RIDE_SECONDS = 7200

# Two sightings in one zone further apart than this are separate visits.
VISIT_GAP_MINUTES = 30

# Mean Earth radius of the haversine distance, metres.
EARTH_RADIUS_M = 6_371_000.0

# Wall clock of the service area.
LOCAL_TZ = "America/Sao_Paulo"

# Key prefix of the snapshot objects in the source bucket.
RAW_PREFIX = "raw/positions"

# Landed snapshot files carry this suffix; anything else (such as a
# half-copied ``.tmp`` file) is not a snapshot.
SNAPSHOT_SUFFIX = ".json.gz"

# Columns identifying one vehicle track.
TRACK = ("line", "direction", "vehicle")


@dataclass(frozen=True)
class Box:
    """Inclusive latitude/longitude box."""

    lat_min: float = LAT_MIN
    lat_max: float = LAT_MAX
    lon_min: float = LON_MIN
    lon_max: float = LON_MAX


DEFAULT_BOX = Box()
