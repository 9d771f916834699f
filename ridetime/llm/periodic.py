"""Stretches of a text that repeat themselves with a fixed period.

A run with period q that lasts for at least 24 words and 3 periods agrees with
itself, shifted by q, over a guaranteed number of words. So lags are taken in
bands, and for each band the word sequences of its guaranteed length are
indexed: two consecutive places of one sequence in a document seed the
diagonal of their lag, which is then extended word by word in both directions.
How far each lag is covered is remembered, and places within it seed nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.llm.text_bytes import Block, blocks, mixed, prefix_sums, runs, span_hashes

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Words over which every run agrees with itself, whatever its period.
SEED_WORDS = min(max(LEAST_WORDS - q, (LEAST_PERIODS - 1) * q) for q in range(1, LEAST_WORDS))

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STEP = 0x9FB21C651E98DF25


class Run(NamedTuple):
    start: int
    length: int
    period: int


def texts_with_repeats(block: Block) -> np.ndarray:
    """Numbers of the texts in which some SEED_WORDS words stand twice. All
    texts with a run are among them."""
    starts, ends, bounds = runs(block.data, block.offsets, ~_SPACE)
    grams, span = span_hashes(prefix_sums(block.data), starts, ends), 1
    while span < SEED_WORDS and len(grams) > span:
        grams = grams[:-span] * np.uint64(pow(_STEP, span, 1 << 64)) + grams[span:]
        span *= 2
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if len(owner) < SEED_WORDS:
        return owner[:0]
    first, last = owner[: len(grams)], owner[SEED_WORDS - 1 :]
    grams, first = mixed(grams + first.astype(np.uint64) * np.uint64(_STEP))[first == last], first[first == last]
    order = np.argsort(grams)
    return np.unique(first[order[1:][grams[order[1:]] == grams[order[:-1]]]])


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading words that two sequences share."""
    at, step, end = 0, 64, min(len(a), len(b))
    while at < end:
        stop = min(at + step, end)
        differs = a[at:stop] != b[at:stop]
        if differs.any():
            return at + int(differs.argmax())
        at, step = stop, step * 2
    return end


def _named(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each distinct pair of numbers."""
    return np.unique(first * (int(second.max()) + 1) + second, return_inverse=True)[1]


def _bands(words: int) -> Iterator[tuple[int, int]]:
    """Smallest and largest lag of each band. A run of any of its periods
    agrees with itself over at least as many words as the largest lag has."""
    low, high = 1, SEED_WORDS
    while low * LEAST_PERIODS <= words and high <= words:
        yield low, high
        low, high = high + 1, (LEAST_PERIODS - 1) * (high + 1)


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs of a sequence of numbered words, by start and period."""
    found: list[Run] = []
    names, span = words, 1
    for low, high in _bands(len(words)):
        # Sequences of ``high`` words, which is no shorter than any lag of the
        # band: the next place of one is then exactly one period further on.
        while span * 2 <= high:
            names, span = _named(names[:-span], names[span:]), span * 2
        if int(names.max()) + 1 == len(names):
            break
        grams = _named(names[: len(words) - high + 1], names[high - span :])
        order = np.argsort(grams, kind="stable")
        lags = np.diff(order)
        seeds = (np.diff(grams[order]) == 0) & (lags >= low) & (lags <= high)
        places, lags = order[:-1][seeds], lags[seeds]
        by_lag = np.lexsort((places, lags))
        places, lags = places[by_lag], lags[by_lag]
        if not len(lags):
            continue
        cuts = np.flatnonzero(np.diff(lags)) + 1
        for group, lag in zip(np.split(places, cuts), lags[np.append(0, cuts)].tolist()):
            at = 0
            while at < len(group):
                place = int(group[at])
                covered = place + _agreeing(words[place:], words[place + lag :])
                start = place - _agreeing(words[:place][::-1], words[: place + lag][::-1])
                if covered + lag - start >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                    found.append(Run(start, covered + lag - start, lag))
                at = int(np.searchsorted(group, covered))
    return sorted(found, key=lambda run: (run.start, run.period))


def _collapsed(text: bytes, repeats: bool) -> tuple[list[Run], bytes]:
    words = text.split()
    if not repeats:
        return [], b" ".join(words)
    numbers: dict[bytes, int] = {}
    found = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64))
    kept = np.ones(len(words), bool)
    for run in found:
        kept[run.start + run.period : run.start + run.length] = False
    return found, b" ".join([word for word, keep in zip(words, kept.tolist()) if keep])


def with_periodic_runs(documents: DataFrame) -> DataFrame:
    """Add runs and collapsed to ``documents``.

    Words are what stands between white space (space, tab, line feed, vertical
    tab, form feed, carriage return). runs lists every maximal stretch of
    words with smallest period q that is at least 24 words and 3 q long, as
    (start, length, period), counted in words from 0 and ordered by start and
    period. collapsed is the text with one space between words and without
    those words that some run holds after its first period. A null text counts
    as empty: no runs and an empty collapsed text. Texts of any length are read
    whole. All columns of ``documents`` stay, except earlier ones of these two
    names; repeated rows are treated alike.
    """

    @F.arrow_udf("struct<runs array<struct<start long, length long, period long>>, collapsed string>")
    def search(texts: pa.Array) -> pa.Array:
        return _searched(texts)

    return (
        documents.drop("runs", "collapsed")
        .withColumn("_periodic", search("text"))
        .withColumn("runs", F.col("_periodic.runs"))
        .withColumn("collapsed", F.col("_periodic.collapsed"))
        .drop("_periodic")
    )


def _texts(block: Block, repeating: set[int]) -> Iterator[tuple[list[Run], bytes]]:
    data = block.data.tobytes()
    for i, (start, end) in enumerate(zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())):
        yield _collapsed(data[start:end], i in repeating)


def _searched(texts: pa.Array) -> pa.Array:
    counts, found, kept = [], [], []
    for block in blocks(texts):
        for listed, collapsed in _texts(block, set(texts_with_repeats(block).tolist())):
            counts.append(len(listed))
            found += listed
            kept.append(collapsed)
    numbers = np.array(found, np.int64).reshape(-1, 3)
    each = pa.StructArray.from_arrays([pa.array(numbers[:, i]) for i in range(3)], ["start", "length", "period"])
    offsets = pa.array(np.cumsum([0, *counts]), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, each), pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "collapsed"]
    )


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, the run with the greatest exponent
    (length / period; ties go to the smallest start, then period; nulls without
    a run) and digests of all its runs and of its collapsed text."""
    before = lambda a, b: (
        F.when(a["length"] * b["period"] != b["length"] * a["period"], b["length"] * a["period"] - a["length"] * b["period"])
        .when(a["start"] != b["start"], a["start"] - b["start"])
        .otherwise(a["period"] - b["period"])
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.get(F.array_sort("runs", lambda a, b: F.signum(before(a, b)).cast("int")), F.lit(0))
    return (
        with_periodic_runs(documents.select("doc_id", "text"))
        .withColumn("best", best)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
            F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
