"""Intermediate results in shared storage, and row identity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetime.sources.scratch import materialise as stored

__all__ = ["row_key", "stored"]


def row_key(*columns: str) -> Column:
    """64-bit content key of a row: the same on every read of the same row,
    whatever its partition. Fully repeated rows share it."""
    return F.xxhash64(*[F.col(c) for c in columns])
