"""How well published ride times predict later rides.

Every ride is judged against the percentiles of the rides of its bucket (trip,
day type, local hour) that had arrived when it departed: the percentiles of a
history that grows with every arrival. No task follows a whole bucket. Its
rides are split by UTC day; a day starts from the counts of all earlier days
(one number per ride time that occurred) and adds its own arrivals in order.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.operators.stats import BUCKET, time_buckets

TYPICAL, BAD_DAY = 0.5, 0.9
#: Judged rides whose histories are counted at once.
BLOCK_RIDES = 256


def _observed(values: np.ndarray, below: np.ndarray, p: float) -> np.ndarray:
    """Per row of running counts ``below`` (rides up to each value): the least
    value that at least the share ``p`` of the row's rides do not exceed."""
    share = Fraction(str(p))
    target = -(-below[:, -1:] * share.numerator // share.denominator)
    return values[(below >= target).argmax(axis=1)]


def growing_percentiles(
    earlier: dict[float, int], arrived: tuple[np.ndarray, np.ndarray], departures: np.ndarray, probs: tuple[float, ...]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Size and observed percentiles of the history at each departure.

    ``earlier`` counts the rides per value from before; ``arrived`` holds the
    times and values of further ones, each of which counts from its time on.
    Percentiles of an empty history are NaN. Departures may come in any order.
    """
    times, minutes = arrived
    values = np.union1d(np.array(list(earlier), float), minutes)
    size = np.zeros(len(departures), np.int64)
    found = [np.full(len(departures), np.nan) for _ in probs]
    if not len(values):
        return size, found
    counts = np.zeros(len(values), np.int64)
    counts[np.searchsorted(values, np.array(list(earlier), float))] = list(earlier.values())
    order = np.argsort(times, kind="stable")
    times, places = times[order], np.searchsorted(values, minutes[order])
    asked = np.argsort(departures, kind="stable")
    known = np.searchsorted(times, departures[asked], "right")
    done = 0
    for first in range(0, len(asked), BLOCK_RIDES):
        rows, until = asked[first : first + BLOCK_RIDES], known[first : first + BLOCK_RIDES]
        added = np.zeros((len(rows), len(values)), np.int64)
        new = np.arange(done, until[-1])
        np.add.at(added, (np.searchsorted(until, new, "right"), places[new]), 1)
        by_row = counts + np.cumsum(added, axis=0)
        below = np.cumsum(by_row, axis=1)
        size[rows] = below[:, -1]
        some = below[:, -1] > 0
        for out, p in zip(found, probs):
            out[rows[some]] = _observed(values, below[some], p)
        counts, done = by_row[-1], until[-1]
    return size, found


def _counts_before_days(key: tuple, days: pa.Table) -> pa.Table:
    """From a bucket's daily counts: for each day, the counts of all earlier ones."""
    total: dict[float, int] = {}
    dates, minutes, rides = [], [], []
    rows = days.sort_by("day").select(["day", "minutes", "rides"])
    for day, values, counts in zip(*(column.to_pylist() for column in rows.columns)):
        dates.append(day)
        minutes.append(list(total))
        rides.append(list(total.values()))
        for value, count in zip(values, counts):
            total[value] = total.get(value, 0) + count
    columns = {name: pa.array([part.as_py()] * len(dates), part.type) for name, part in zip(BUCKET, key)}
    return pa.table(columns | {"day": pa.array(dates, pa.date32()), "minutes": pa.array(minutes, pa.list_(pa.float64())), "rides": pa.array(rides, pa.list_(pa.int64()))})


def _judge_day(key: tuple, events: pa.Table, earlier: pa.Table) -> pa.Table:
    """Judge the rides that departed on one day in one bucket."""
    before = dict(zip(earlier["minutes"][0].as_py(), earlier["rides"][0].as_py())) if len(earlier) else {}
    departs = events["departs"].to_numpy()
    at, minutes = events["at"].to_numpy(), events["ride_minutes"].to_numpy()
    ridden = minutes[departs]
    size, (typical, bad) = growing_percentiles(before, (at[~departs], minutes[~departs]), at[departs], (TYPICAL, BAD_DAY))
    judged = size > 0
    row = {
        "trips": len(ridden),
        "judged_trips": int(judged.sum()),
        "error_minutes": float(np.abs(ridden[judged] - typical[judged]).sum()),
        "within_bad": int((ridden[judged] <= bad[judged]).sum()),
    }
    return pa.table({name: pa.array([part.as_py()], part.type) for name, part in zip(BUCKET, key)} | {k: [v] for k, v in row.items()})


def estimate_backtest(trips: DataFrame) -> DataFrame:
    """Per (trip, day_type, hour_local): rides, judged rides, the mean distance
    of their minutes from the p50 known at departure, and the share that took
    at most the p90 known at departure.

    A ride knows the rides of its bucket that had arrived by its departure;
    without any it is not judged, and a bucket without judged rides has null
    averages. ``trips`` is read twice: store it first.
    """
    rides = time_buckets(trips).select(*BUCKET, "departed_at", "arrived_at", "ride_minutes").where("ride_minutes is not null")
    event = lambda at, departs: F.struct(F.to_date(at).alias("day"), F.unix_micros(at).alias("at"), F.lit(departs).alias("departs"))
    events = rides.select(*BUCKET, "ride_minutes", F.explode(F.array(event("arrived_at", False), event("departed_at", True))).alias("e"))
    events = events.select(*BUCKET, "e.*", "ride_minutes")
    # A day needs a row of its own even if all its rides arrive on the next.
    per_value = events.groupBy(*BUCKET, "day", "ride_minutes").agg(F.count_if(~F.col("departs")).alias("n"))
    daily = per_value.groupBy(*BUCKET, "day").agg(F.collect_list(F.when(F.col("n") > 0, F.struct("ride_minutes", "n"))).alias("counts"))
    daily = daily.select(*BUCKET, "day", F.col("counts.ride_minutes").alias("minutes"), F.col("counts.n").alias("rides"))
    bucket = "trip string, day_type string, hour_local int"
    earlier = daily.groupBy(*BUCKET).applyInArrow(_counts_before_days, f"{bucket}, day date, minutes array<double>, rides array<long>")
    keys = [*BUCKET, "day"]
    judged = (
        events.groupBy(*keys)
        .cogroup(earlier.groupBy(*keys))
        .applyInArrow(_judge_day, f"{bucket}, trips long, judged_trips long, error_minutes double, within_bad long")
    )
    return (
        judged.groupBy(*BUCKET)
        .agg(*[F.sum(c).alias(c) for c in ("trips", "judged_trips", "error_minutes", "within_bad")])
        .where("trips > 0")
        .select(
            *BUCKET,
            "trips",
            "judged_trips",
            F.try_divide("error_minutes", "judged_trips").alias("mean_abs_error_minutes"),
            F.try_divide("within_bad", "judged_trips").alias("within_bad_share"),
        )
    )
