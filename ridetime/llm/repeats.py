"""Exact removal of long byte strings that occur more than once in a corpus.

A string of 200 bytes that starts anywhere else, in the same or another
document, is removed wherever it stands. Every 200-byte window belongs to its
anchor, the 64-byte piece in it with the least hash, and so equal windows meet
at equal anchors: documents are cut into short strings of windows with one
anchor, only strings of repeated anchors go on, and a suffix order over them
tells which windows repeat. Joins with tables that grow with the corpus are
sort-merge joins at every size, so no task ever holds such a table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.llm.minhash import in_block_pairs
from ridetime.llm.storage import row_key, stored
from ridetime.llm.suffix_order import suffix_order
from ridetime.llm.text_bytes import blocks, prefix_sums, span_hashes
from ridetime.sources.tables import read_table

WINDOW = 200
ANCHOR = 64
#: Bytes handled at once; window positions must fit into the low bits beside a hash.
SEGMENT = 1 << 17
POSITION_BITS = np.uint64(20)
#: Distinct strings of one anchor compared at once, and bytes put in one suffix order.
GROUP_BLOCK = 4000
ORDER_BYTES = 1 << 17


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut texts into strings of neighbouring windows with the same anchor.

    Returns for each string: its text, its first byte there, its length, the
    anchor's place in it, the anchor's hash and the string's hash.
    """
    found = []
    for start in range(0, len(data) - WINDOW + 1, SEGMENT):
        part = data[start : start + SEGMENT + WINDOW - 1]
        sums = prefix_sums(part)
        places = np.arange(len(part) - ANCHOR + 1)
        hashes = span_hashes(sums, places, places + ANCHOR)
        packed = hashes >> POSITION_BITS << POSITION_BITS | places.astype(np.uint64)
        least = _sliding_least(packed, WINDOW - ANCHOR + 1)
        windows = np.arange(len(least)) + start
        text = np.searchsorted(offsets, windows, "right") - 1
        whole = windows + WINDOW <= offsets[text + 1]
        fresh = whole.copy()
        fresh[1:] &= (least[1:] != least[:-1]) | (text[1:] != text[:-1])
        last = whole.copy()
        last[:-1] &= fresh[1:] | ~whole[1:]
        a, b = np.flatnonzero(fresh), np.flatnonzero(last) + WINDOW
        anchor = (least[a] & np.uint64((1 << 20) - 1)).astype(np.int64)
        found.append((text[a], a + start - offsets[text[a]], b - a, anchor - a, hashes[anchor], span_hashes(sums, a, b)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.zeros(0, np.int64) for _ in range(6))


_STRINGS = "row long, at int, length int, anchor_at int, anchor long, string long"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("row").to_numpy()
        for block in blocks(batch.column("text"), SEGMENT):
            text, at, length, anchor_at, anchor, string = anchored_strings(block.data, block.offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows[block.first + text]),
                    *(pa.array(x.astype(np.int32)) for x in (at, length, anchor_at)),
                    *(pa.array(x.astype(np.int64)) for x in (anchor, string)),
                ],
                ["row", "at", "length", "anchor_at", "anchor", "string"],
            )


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def _longest_common(parts: list[bytes]) -> list[int]:
    """For each part, its longest common prefix with any other."""
    order = sorted(range(len(parts)), key=parts.__getitem__)
    longest = [0] * len(parts)
    for x, y in zip(order, order[1:]):
        n = _common(parts[x], parts[y])
        longest[x], longest[y] = max(longest[x], n), max(longest[y], n)
    return longest


def _worth_ordering(group: dict[int, tuple[bytes, int]]) -> dict[bytes, list[tuple[int, int]]]:
    """What strings around one anchor may share with another of them:
    text -> (string, where the text starts in it)."""
    texts = list(group.values())
    right = _longest_common([text[at:] for text, at in texts])
    left = _longest_common([text[:at][::-1] for text, at in texts])
    shared: dict[bytes, list[tuple[int, int]]] = {}
    for string, (text, at), before, after in zip(group, texts, left, right):
        if before + after >= WINDOW:
            shared.setdefault(text[at - before : at + after], []).append((string, at - before))
    return shared


def repeated_windows(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, the starts of its windows that also start elsewhere in
    ``texts``, found as equal neighbours in the suffix order."""
    laid = np.frombuffer(b"".join(text + b"\0" for text in texts) + bytes(WINDOW), np.uint8)
    ends = np.cumsum([len(text) + 1 for text in texts])
    order = np.array(suffix_order(texts))
    order = order[order + WINDOW < ends[np.searchsorted(ends, order, "right")]]
    windows = sliding_window_view(laid, WINDOW)
    repeated = np.zeros(len(laid), bool)
    for first in range(0, len(order) - 1, 8192):
        some = order[first : first + 8193]
        rows = windows[some]
        equal = (rows[1:] == rows[:-1]).all(axis=1)
        repeated[some[1:][equal]] = repeated[some[:-1][equal]] = True
    starts = ends - [len(text) + 1 for text in texts]
    return [np.flatnonzero(repeated[a : b - 1]) for a, b in zip(starts, ends)]


def _covered(windows: np.ndarray) -> Iterator[tuple[int, int]]:
    """Maximal runs of bytes covered by windows with these starts."""
    if len(windows):
        breaks = np.flatnonzero(np.diff(windows) > WINDOW)
        yield from zip(windows[np.r_[0, breaks + 1]].tolist(), (windows[np.r_[breaks, -1]] + WINDOW).tolist())


def _order_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs (string, from, to) of groups that arrive sorted by task."""
    waiting: dict[bytes, list[tuple[int, int]]] = {}
    held: set[int] = set()
    size = 0

    def flush() -> pa.RecordBatch:
        nonlocal size
        texts = list(waiting)
        found = []
        for text, windows in zip(texts, repeated_windows(texts) if texts else []):
            owners = waiting[text]
            runs = [(0, len(text))] if len(owners) > 1 else list(_covered(windows))
            found += [(string, start + a, start + b) for string, start in owners for a, b in runs]
        waiting.clear()
        held.clear()
        size = 0
        return pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in found], pa.int64()), *(pa.array([x[i] for x in found], pa.int32()) for i in (1, 2))],
            ["string", "from", "to"],
        )

    def finish(group: dict[int, tuple[bytes, int]]) -> Iterator[pa.RecordBatch]:
        """Let a whole task wait. A string goes to several tasks when its anchor
        is common; two of them in one order would match it with itself."""
        nonlocal size
        shared = _worth_ordering(group)
        strings = {string for owners in shared.values() for string, _ in owners}
        if not held.isdisjoint(strings):
            yield flush()
        held.update(strings)
        size += sum(map(len, shared))
        for part, owners in shared.items():
            waiting.setdefault(part, []).extend(owners)
        if size > ORDER_BYTES:
            yield flush()

    current, group = None, {}
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("task", "string", "anchor_at", "text"))
        for task, string, anchor_at, text in zip(*columns):
            if task != current:
                yield from finish(group)
                current, group = task, {}
            group[string] = (text, anchor_at)
    yield from finish(group)
    yield flush()


def repeated_runs(documents: DataFrame) -> DataFrame:
    """(row, runs): for each document with repeated 200-byte strings, the
    byte runs they cover, sorted; neighbouring and overlapping runs may still
    be separate. ``row`` is the content key of doc_id and text."""
    texts = documents.select(row_key("doc_id", "text").alias("row"), "text")
    strings = stored(texts.mapInArrow(_cut, _STRINGS))
    repeated = stored(strings.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    strings = stored(strings.join(repeated.hint("merge"), "anchor"))
    distinct = stored(
        strings.groupBy("anchor", "string").agg(
            F.count("*").alias("n"), F.min(F.struct("row", "at", "length", "anchor_at")).alias("where")
        )
    )
    several = distinct.groupBy("anchor").agg(F.count("*").alias("m")).where("m > 1").select("anchor")
    compared = distinct.join(stored(several), "anchor").select("anchor", "string", "where.*")
    body = F.substring(F.col("text").cast("binary"), F.col("at") + 1, F.col("length"))
    groups = (
        texts.join(stored(compared).hint("merge"), "row")
        .select("anchor", "string", "anchor_at", body.alias("text"))
    )
    groups = in_block_pairs(stored(groups), "anchor", "string", GROUP_BLOCK)
    partly = (
        groups.select("task", "string", "anchor_at", "text")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_order_groups, "string long, from int, to int")
    )
    wholly = distinct.where("n > 1").select("string", F.lit(0).alias("from"), F.col("where.length").alias("to"))
    runs = stored(wholly.unionByName(partly).distinct())
    return (
        strings.join(runs.hint("merge"), "string")
        .select("row", F.struct((F.col("at") + F.col("from")).alias("from"), (F.col("at") + F.col("to")).alias("to")).alias("run"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("run")).alias("runs"))
    )


_LEFT = "struct<n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string>"


def _left(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """What is left of each text without the bytes of its runs."""
    out = []
    for text, removed_runs in zip(texts, runs):
        body = (text.as_py() or "").encode()
        kept, removed, spans, end = [], 0, 0, 0
        for run in removed_runs.as_py() or []:
            if not spans or run["from"] > end:
                kept.append(body[end : run["from"]])
                spans, end = spans + 1, run["from"]
            removed += max(run["to"] - end, 0)
            end = max(run["to"], end)
        left = b"".join([*kept, body[end:]])
        # Characters that lost some of their bytes go as a whole.
        out.append((len(body), removed, spans, hashlib.sha256(left).hexdigest(), left.decode(errors="ignore")))
    names = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string(), "kept_text": pa.string()}
    return pa.StructArray.from_arrays([pa.array([x[i] for x in out], kind) for i, kind in enumerate(names.values())], list(names))


def without_repeats(documents: DataFrame) -> DataFrame:
    """Add what is left of each document's text without its repeated strings.

    Removes every byte covered by a 200-byte string that also starts anywhere
    else in ``documents`` (doc_id, text), judged on the input; copies of one
    row count as different places. Adds n_bytes, n_removed, n_spans (maximal
    removed runs), kept_sha256 (of the remaining bytes) and kept_text (the
    remaining bytes without broken characters).

    A null text counts as empty; texts under 200 bytes stay whole. Null and
    repeated doc_ids are allowed. All columns stay, except earlier ones of the
    five names. An empty table stays empty.
    """
    documents = documents.drop("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text")
    runs = stored(repeated_runs(documents)).withColumnRenamed("row", "_row")
    rows = documents.withColumn("_row", row_key("doc_id", "text")).join(runs.hint("merge"), "_row", "left")
    return rows.withColumn("_left", F.arrow_udf(_left, _LEFT)("text", "runs")).select(*documents.columns, "_left.*")


def remove_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """The folder's documents without repeated 200-byte strings: doc_id,
    n_bytes, n_removed, n_spans, kept_sha256."""
    documents = read_table(spark, tables, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return without_repeats(documents).drop("text", "kept_text")
