"""Neighbour and running values along ordered groups, split by day.

``lead``, ``lag`` and running sums over a whole group would put all of a
group's history into one task: a track seen for years, or a track whose
vehicle id the feed leaves null, grows with the data. These helpers window
over (group, UTC day of the ordering column) instead, so a task holds at most
one group-day, and stitch day boundaries with one summary row per group-day:
the first and last row of each day and its total, which a second, small
window over each group's days turns into "next day's first row", "previous
day's last row" and "sum of earlier days". The summaries are aggregated from
the day-window's output, so the input is shuffled once.

The group columns are packed into one struct column: struct equality treats
null fields as equal and the struct is never null, so the boundary join is a
plain equi-join on (group, day) that reuses the day-window's partitioning.
The ordering column must be unique within a group and never null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY = "_seq_day"
_KEY = "_seq_key"


def _with_day(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    return df.withColumn(_KEY, F.struct(*keys)).withColumn(_DAY, F.to_date(order))


def with_next(df: DataFrame, keys: list[str], order: str, cols: dict[str, str]) -> DataFrame:
    """Add, for each row, the values of ``cols`` ({source: output name}) on the
    group's next row in ``order``; null on the group's last row."""
    return _neighbour(df, keys, order, cols, forward=True)


def with_previous(df: DataFrame, keys: list[str], order: str, cols: dict[str, str]) -> DataFrame:
    """Add, for each row, the values of ``cols`` ({source: output name}) on the
    group's previous row in ``order``; null on the group's first row."""
    return _neighbour(df, keys, order, cols, forward=False)


def _neighbour(df: DataFrame, keys, order, cols, forward: bool) -> DataFrame:
    base_cols = df.columns
    d = _with_day(df, keys, order)
    w = Window.partitionBy(_KEY, _DAY).orderBy(order)
    step = F.lead if forward else F.lag
    sources = [order] + [c for c in cols if c != order]
    # The edge row of a day is the one the *other* direction reaches from the
    # neighbouring day: its first row when looking forward, its last when back.
    other_step = F.lag if forward else F.lead
    inner = d.select(
        "*",
        *[step(c).over(w).alias(f"_in_{c}") for c in sources],
        other_step(order).over(w).isNull().alias("_is_edge"),
    )
    # The edge rows keep every input column, so both branches read the same
    # exchange of the input and Spark reuses it instead of recomputing.
    edge = inner.where("_is_edge").select(
        _KEY, _DAY, F.struct(*sources).alias("_edge"), F.struct(*base_cols).alias("_row")
    )
    days = Window.partitionBy(_KEY).orderBy(_DAY)
    across = edge.select(_KEY, _DAY, step("_edge").over(days).alias("_other"), F.col("_row").isNotNull().alias("_k"))
    joined = inner.join(across.where("_k"), [_KEY, _DAY], "left")
    at_edge = F.col(f"_in_{order}").isNull()
    outs = [
        F.when(at_edge, F.col("_other").getField(c)).otherwise(F.col(f"_in_{c}")).alias(name)
        for c, name in cols.items()
    ]
    return joined.select(*base_cols, *outs)


def with_surroundings(df: DataFrame, keys: list[str], order: str, col: str, names: tuple[str, str, str, str]) -> DataFrame:
    """Add the values of ``col`` (never null) on the group's rows around each
    row: ``names`` are those of the row two before, the one before, the one
    after and the one two after; null beyond the group's ends."""
    base_cols = df.columns
    w = Window.partitionBy(_KEY, _DAY).orderBy(order)
    steps = {"_b2": F.lag(col, 2), "_b1": F.lag(col), "_a1": F.lead(col), "_a2": F.lead(col, 2)}
    inner = _with_day(df, keys, order).select("*", *[step.over(w).alias(name) for name, step in steps.items()])
    # One row per group-day holds its two first and two last values. It keeps
    # an input row, so that both branches read the same exchange of the input.
    ends = inner.where("_b1 is null or _a1 is null").groupBy(_KEY, _DAY).agg(
        F.first(F.when(F.col("_b1").isNull(), F.array_compact(F.array(col, "_a1"))), True).alias("_first"),
        F.first(F.when(F.col("_a1").isNull(), F.array_compact(F.array("_b1", col))), True).alias("_last"),
        F.first(F.struct(*base_cols)).alias("_row"),
    )
    days = Window.partitionBy(_KEY).orderBy(_DAY)
    # The day next to this one may hold a single row; then the second is a day further.
    across = ends.select(
        _KEY,
        _DAY,
        F.flatten(F.array_compact(F.array(F.lag("_last", 2).over(days), F.lag("_last").over(days)))).alias("_earlier"),
        F.flatten(F.array_compact(F.array(F.lead("_first").over(days), F.lead("_first", 2).over(days)))).alias("_later"),
        F.col("_row").isNotNull().alias("_k"),
    )
    joined = inner.join(across.where("_k"), [_KEY, _DAY], "left")
    before = F.concat("_earlier", F.array_compact(F.array("_b2", "_b1")))
    after = F.concat(F.array_compact(F.array("_a1", "_a2")), "_later")
    places = ((before, -2), (before, -1), (after, 1), (after, 2))
    return joined.select(*base_cols, *[F.try_element_at(rows, F.lit(at)).alias(name) for (rows, at), name in zip(places, names)])


def running_sum(df: DataFrame, keys: list[str], order: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to and
    including this one, in ``order``."""
    base_cols = df.columns
    d = _with_day(df, keys, order).withColumn("_seq_v", value)
    w = Window.partitionBy(_KEY, _DAY).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = d.select(
        "*", F.sum("_seq_v").over(running).alias("_seq_in"), F.lead(order).over(w).isNull().alias("_is_last")
    )
    # A day's last running value is its total.
    totals = inner.where("_is_last").select(
        _KEY, _DAY, F.col("_seq_in").alias("_seq_t"), F.struct(*base_cols).alias("_row")
    )
    days = Window.partitionBy(_KEY).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _KEY,
        _DAY,
        F.coalesce(F.sum("_seq_t").over(days), F.lit(0)).alias("_seq_off"),
        F.col("_row").isNotNull().alias("_k"),
    )
    joined = inner.join(offsets.where("_k"), [_KEY, _DAY], "left")
    return joined.select(*base_cols, (F.col("_seq_in") + F.col("_seq_off")).alias(name))
