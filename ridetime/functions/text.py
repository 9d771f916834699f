"""Names, keys and paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetime.config import RAW_PREFIX


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Text before and after the last hyphen of a public line name.
_LAST_HYPHEN = r"(?s)^(.*)-([^-]*)$"


def split_line_name(name) -> tuple[Column, Column]:
    """(number, suffix) of a line name split at its last '-'; both null when
    the name has no hyphen. Nothing is trimmed."""
    name = _col(name)
    has = name.contains("-")
    number = F.when(has, F.regexp_extract(name, _LAST_HYPHEN, 1))
    suffix = F.when(has, F.regexp_extract(name, _LAST_HYPHEN, 2))
    return number, suffix


def snapshot_tail(run_at) -> Column:
    """'dt=YYYY-MM-DD/hour=HH/positions_YYYYMMDDTHHMMSSZ.json.gz' of a run time,
    on the session clock (UTC), truncated to the second."""
    ts = _col(run_at)
    return F.concat(
        F.lit("dt="),
        F.date_format(ts, "yyyy-MM-dd"),
        F.lit("/hour="),
        F.date_format(ts, "HH"),
        F.lit("/positions_"),
        F.date_format(ts, "yyyyMMdd'T'HHmmss'Z'"),
        F.lit(".json.gz"),
    )


def snapshot_key(run_at, prefix: str = RAW_PREFIX, collector=None) -> Column:
    """Object key of a run's snapshot: prefix[/collector]/tail."""
    parts = [F.lit(prefix.rstrip("/") + "/")]
    if collector is not None:
        parts += [_col(collector), F.lit("/")]
    return F.concat(*parts, snapshot_tail(run_at))


def collector_of(path) -> Column:
    """Text before the first '/' of a relative snapshot path."""
    return F.substring_index(_col(path), "/", 1)


def run_time_from_name(path) -> Column:
    """UTC instant written in a snapshot file name (positions_YYYYMMDDTHHMMSSZ)."""
    stamp = F.regexp_extract(_col(path), r"positions_(\d{8}T\d{6})Z", 1)
    return F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit("yyyyMMdd'T'HHmmss"))


def relative_path(key, prefix: str = RAW_PREFIX) -> Column:
    """Object key without the prefix and the slash after it.

    The prefix may be given with or without its trailing slash. Keys outside
    the prefix give null.
    """
    root = prefix.rstrip("/") + "/"
    key = _col(key)
    return F.when(key.startswith(root), F.substring(key, len(root) + 1, 1 << 30))


def error_type(error) -> Column:
    """Exception type of a poll error: text before the first ':' (all of it
    without one), trimmed; null when there is no error."""
    return F.regexp_replace(F.substring_index(_col(error), ":", 1), r"^\s+|\s+$", "")
