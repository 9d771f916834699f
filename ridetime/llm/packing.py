"""Packing documents into fixed-length training sequences.

Only the histogram of piece lengths matters for how well pieces pack, and it
has no more entries than a sequence has tokens. The driver solves the
configuration linear program over it: which fillings of one sequence to use,
and how often. Multiplicative weights price the lengths, a knapsack dynamic
program finds the best filling for the prices, and the result is rounded. The
pieces themselves stay distributed and look their place up by their rank among
pieces of the same length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetime.llm.storage import row_key, stored
from ridetime.llm.tokens import word_tokenizer
from ridetime.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
PRICING_ROUNDS = 200
#: Pieces of one length numbered in one task.
RANK_BLOCK = 200_000

Filling = tuple[int, list[int]]


def best_filling(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> list[int]:
    """Lengths (with repeats) of the most valuable filling of one sequence."""
    value, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    usable = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        n = usable[room]
        value[room], chosen[room] = value[room - 1], -1
        if n:
            worth = value[room - lengths[:n]] + prices[:n]
            best = worth.argmax()
            if worth[best] > value[room]:
                value[room], chosen[room] = worth[best], best
    filling, room = [], capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            filling.append(int(lengths[chosen[room]]))
            room -= filling[-1]
    return filling


def best_fit(left: Counter, capacity: int) -> list[Filling]:
    """Pack what is left, longest first, each into the fullest sequence that
    still has room; equal sequences are handled together."""
    by_room: dict[int, list[Filling]] = {}
    for length in sorted(left, reverse=True):
        waiting = left[length]
        for room in range(length, capacity):
            if not waiting:
                break
            for count, filling in by_room.pop(room, []):
                used = min(count, waiting)
                waiting -= used
                if used:
                    by_room.setdefault(room - length, []).append((used, [*filling, length]))
                if count > used:
                    by_room.setdefault(room, []).append((count - used, filling))
        each = capacity // length
        for count, copies in ((waiting // each, each), (1, waiting % each)):
            if count and copies:
                by_room.setdefault(capacity - copies * length, []).append((count, [length] * copies))
    return [filling for group in by_room.values() for filling in group]


def plan_fillings(histogram: dict[int, int], capacity: int, rounds: int = PRICING_ROUNDS) -> list[Filling]:
    """(how often, lengths in order) of sequence fillings that hold every piece
    of ``histogram`` (length -> number of pieces) exactly once."""
    left = Counter({length: n for length, n in histogram.items() if n})
    plan: list[Filling] = [(left.pop(capacity), [capacity])] if capacity in left else []
    if not left:
        return plan
    lengths = np.array(sorted(left))
    demand = np.array([left[n] for n in lengths.tolist()], float)
    place = {n: i for i, n in enumerate(lengths.tolist())}
    prices, covered = lengths / capacity, np.zeros(len(lengths))
    used: Counter = Counter()
    for _ in range(rounds):
        filling = tuple(best_filling(lengths, prices, capacity))
        items = Counter(filling)
        at = np.array([place[n] for n in items])
        share = np.array(list(items.values())) / demand[at]
        used[filling] += 1 / share.max()
        covered[at] += share / share.max()
        prices[at] *= np.exp(-0.5 * share / share.max())
    # Scaled so that lengths are covered once on average, weighted by tokens.
    scale = (demand * lengths).sum() / (covered * demand * lengths).sum()
    for finish in (False, True):
        for filling, weight in used.most_common():
            items = Counter(filling)
            most = min(left[n] // k for n, k in items.items())
            copies = most if finish and sum(filling) == capacity else min(most, int(weight * scale))
            if copies:
                plan.append((copies, list(filling)))
                left.subtract({n: k * copies for n, k in items.items()})
    return plan + best_fit(+left, capacity)


def _places(plan: list[Filling]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces of each length go: runs of ranks, sorted by (length,
    first rank), with the sequence and offset of their first piece."""
    ranks: Counter = Counter()
    runs, sequence = [], 0
    for copies, filling in plan:
        offset = 0
        for length in filling:
            runs.append((length, ranks[length], sequence, offset))
            ranks[length] += copies
            offset += length
        sequence += copies
    runs.sort()
    table = np.array(runs, np.int64).reshape(-1, 4)
    return table[:, 0] << 48 | table[:, 1], table[:, 2], table[:, 3]


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of every document: doc_id, row, piece, start, length and
    ids_crc32. Each document ends with token 0, and only documents of more
    than ``capacity`` tokens are cut. A null text counts as empty."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        for batch in batches:
            out = []
            for doc_id, row, text in zip(*(batch.column(c) for c in ("doc_id", "row", "text"))):
                ids = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    out.append((doc_id.as_py(), row.as_py(), piece, start, len(part), zlib.crc32(part.tobytes())))
            kinds = {"doc_id": pa.int64(), "row": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds.values())] if out else [pa.array([], k) for k in kinds.values()], list(kinds))

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), row_key("doc_id", "text").alias("row"), "text")
    return rows.mapInArrow(cut, "doc_id long, row long, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every token piece of ``documents`` (doc_id, text) in a sequence.

    Returns per piece: doc_id, piece (from 0), start (the document's tokens
    before it), length, ids_crc32 (of its little-endian unsigned 32-bit ids),
    sequence_id and offset. Pieces in a sequence leave no gap and never exceed
    ``capacity`` tokens. A null or empty text is one piece of one token. Null
    and repeated doc_ids are allowed, further columns are ignored, and an
    empty table gives an empty result.
    """
    pieces = stored(token_pieces(documents, tokenizer_file, capacity))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = documents.sparkSession.sparkContext.broadcast(_places(plan_fillings(histogram, capacity)))

    parts = sum(histogram.values()) // RANK_BLOCK + 1
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("row", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "part").count()
    counts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("row", "piece"))
    ranked = pieces.withColumn("own", own - 1).join(stored(counts), ["length", "part"])

    @F.arrow_udf("struct<sequence_id long, offset long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        keys, sequences, offsets = places.value
        wanted = length.to_numpy() << 48 | rank.to_numpy()
        run = np.searchsorted(keys, wanted, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[run] + wanted - keys[run]), pa.array(offsets[run])], ["sequence_id", "offset"])

    return ranked.withColumn("place", place("length", F.col("before") + F.col("own"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"
    )


def default_tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The folder's documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables, "documents"), default_tokenizer_file())
