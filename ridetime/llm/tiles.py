"""Meetings of all rows of two tables within a part, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.llm.storage import stored
from ridetime.operators.joins import join_on_hot_keys

#: Rows of either table that one task holds.
TILE_ROWS = 16_384
#: Scores that a task computes at once.
BLOCK_SCORES = 1 << 22


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    flat = vectors.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _blocks_before(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def meet(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    ids: tuple[str, str],
    work: Callable[[pa.Table, pa.Table], pa.Table],
    result: str,
) -> DataFrame:
    """Bring every left row together with every right row of its part.

    Rows with equal ``on`` form a part, however large. Both sides of it are
    cut into blocks by a hash of their id (``ids``: left's and right's), and
    ``work`` sees each pair of blocks once. Parts that only one side has are
    left out. ``left`` and ``right`` are read twice: store what is costly.
    """
    counts = [rows.groupBy(*on).agg(F.ceil(F.count("*") / TILE_ROWS).alias(name)) for rows, name in ((left, "_lefts"), (right, "_rights"))]
    # Stored, so that the planner knows how small it is and sends this table to
    # every task, not the rows: one that visits many parts looks small as well.
    blocks = stored(counts[0].join(counts[1], on))
    lefts = (
        join_on_hot_keys(left, blocks, on, ids[0])
        .withColumn("_left", F.pmod(F.xxhash64(ids[0]), "_lefts"))
        .withColumn("_right", _blocks_before(F.col("_rights")))
    )
    rights = (
        join_on_hot_keys(right, blocks, on, ids[1])
        .withColumn("_right", F.pmod(F.xxhash64(ids[1]), "_rights"))
        .withColumn("_left", _blocks_before(F.col("_lefts")))
    )
    keys = [*on, "_left", "_right"]
    return (
        lefts.select(*keys, *[c for c in left.columns if c not in on])
        .groupBy(*keys)
        .cogroup(rights.select(*keys, *[c for c in right.columns if c not in on]).groupBy(*keys))
        .applyInArrow(work, result)
    )
