"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that share the rows of one hot key.
SHARES = 32


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null (group keys may be null),
    keeping one copy of each key column."""
    r = right.select(*[right[k].alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def join_on_hot_keys(rows: DataFrame, groups: DataFrame, keys: list[str], spread_by: str) -> DataFrame:
    """:func:`join_on_keys` where a key may hold a large part of ``rows``.

    ``groups`` has one narrow row per key. It is repeated for each of
    ``SHARES`` shares, and the rows of a key are dealt over the shares by a
    hash of ``spread_by``, so no task receives a whole hot key.
    """
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(spread_by), F.lit(SHARES)))
    repeated = groups.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    return join_on_keys(dealt, repeated, [*keys, "_share"]).drop("_share")
