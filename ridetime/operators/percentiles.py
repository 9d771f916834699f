"""Exact observed percentiles, computed as distributed aggregates.

For probability p and a group of n values, the observed (nearest-rank)
percentile is the smallest value v such that at least p * n values are <= v;
it is always one of the group's values and never interpolated. The rank
target ceil(p * n) is computed in decimal arithmetic, so 0.9 * 10 is 9.

Two plans give the same exact answer:

``histogram`` - values are reduced to (value, count) with a partially
aggregated ``groupBy``; a running sum over each group's histogram, ordered by
value, finds the first value whose cumulative count reaches the target. Work
per group is its number of *distinct* values, so this is the plan for
quantities with a small domain (ride minutes are rounded to 0.1 in [5, 120]:
at most 1,151 values per group, however many rides).

``band`` - for values with an unbounded domain (ages in microseconds, say) in
groups that may be very large. A first pass builds mergeable quantile
sketches per group (``percentile_approx``, rank error at most n / accuracy)
and brackets each target by values whose ranks lie below and above it. A
second pass counts, per group, the rows below the bracket in one bucket and
keeps a histogram of the values inside it; the running sum then only walks
about 6 n / accuracy rows of the band. No task ever holds a whole group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetime.operators.joins import join_on_hot_keys, join_on_keys


def _target(p: float, n):
    return F.ceil(F.lit(Decimal(str(p))) * n)


def observed_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: dict[str, float],
    count_name: str | None = None,
    method: str = "histogram",
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group of ``keys``: the observed percentile of ``value`` for each
    output column of ``probs`` ({name: p}); optionally the value count.

    Null values are ignored. Groups with no non-null value give no row.
    """
    if method == "band":
        return _band(df, keys, value, probs, count_name, accuracy)
    if method != "histogram":
        raise ValueError(f"unknown method {method!r}")
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    return percentiles_from_counts(hist, keys, value, "_c", probs, count_name)


def percentiles_from_counts(
    hist: DataFrame, keys: list[str], value: str, count: str, probs: dict[str, float], count_name: str | None = None
) -> DataFrame:
    """Observed percentiles from a histogram: rows of (keys, value, count)
    with one row per distinct value and a positive count."""
    hist = hist.select(*keys, value, F.col(count).alias("_c"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    h = hist.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(whole))
    aggs = []
    if count_name:
        aggs.append(F.max("_n").cast("bigint").alias(count_name))
    for name, p in probs.items():
        aggs.append(F.min(F.when(F.col("_cum") >= _target(p, F.col("_n")), F.col(value))).alias(name))
    return h.groupBy(*keys).agg(*aggs)


def _band(df: DataFrame, keys, value, probs, count_name, accuracy) -> DataFrame:
    names = list(probs)
    v = F.col(value)
    data = df.where(v.isNotNull()).select(*keys, value)
    margin = 3.0 / accuracy
    qs = []
    for p in probs.values():
        qs += [max(0.0, p - margin), min(1.0, p + margin)]
    summary = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, qs, accuracy).alias("_q")
    )
    summary = summary.select(
        *keys,
        "_n",
        *[F.col("_q")[2 * i].alias(f"_lo{i}") for i in range(len(names))],
        *[F.col("_q")[2 * i + 1].alias(f"_hi{i}") for i in range(len(names))],
    )
    j = join_on_hot_keys(data, summary, keys, value)
    # Each row joins the band of every percentile whose upper bracket it does
    # not exceed; rows under the lower bracket fall in that band's null bucket.
    idx = F.filter(
        F.array(*[F.lit(i) for i in range(len(names))]),
        lambda i: v <= F.element_at(F.array(*[F.col(f"_hi{k}") for k in range(len(names))]), i + 1),
    )
    lo_of = F.element_at(F.array(*[F.col(f"_lo{k}") for k in range(len(names))]), F.col("_i") + 1)
    p_of = F.element_at(F.array(*[F.lit(Decimal(str(p))) for p in probs.values()]), F.col("_i") + 1)
    los = [f"_lo{k}" for k in range(len(names))]
    banded = j.select(*keys, value, "_n", *los, F.explode(idx).alias("_i"))
    bucketed = banded.select(*keys, "_n", "_i", F.when(v >= lo_of, v).alias("_v"))
    hist = bucketed.groupBy(*keys, "_i", "_v").agg(F.count(F.lit(1)).alias("_c"), F.max("_n").alias("_n"))
    running = (
        Window.partitionBy(*keys, "_i")
        .orderBy(F.col("_v").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    h = hist.withColumn("_cum", F.sum("_c").over(running))
    hit = F.when(F.col("_v").isNotNull() & (F.col("_cum") >= F.ceil(p_of * F.col("_n"))), F.col("_v"))
    picked = h.groupBy(*keys, "_i").agg(F.min(hit).alias("_pick"))
    out = picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_pick"))).alias(name) for i, name in enumerate(names)]
    )
    if count_name:
        out = join_on_keys(out, summary.select(*keys, F.col("_n").cast("bigint").alias(count_name)), keys)
        out = out.select(*keys, count_name, *names)
    return out
