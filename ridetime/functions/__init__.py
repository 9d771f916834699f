"""Column expressions. Each returns a ``Column`` built from Spark built-ins,
so the work stays inside whole-stage code generation."""

from ridetime.functions.geo import haversine_m
from ridetime.functions.text import (
    collector_of,
    error_type,
    relative_path,
    run_time_from_name,
    snapshot_key,
    snapshot_tail,
    split_line_name,
)
from ridetime.functions.time import (
    day_type,
    gap_seconds,
    local_time,
    parse_instant,
    ride_minutes,
    shift_minutes,
)

__all__ = [
    "collector_of",
    "day_type",
    "error_type",
    "gap_seconds",
    "haversine_m",
    "local_time",
    "parse_instant",
    "relative_path",
    "ride_minutes",
    "run_time_from_name",
    "shift_minutes",
    "snapshot_key",
    "snapshot_tail",
    "split_line_name",
]
