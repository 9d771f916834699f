"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles reaches a threshold. Candidates come from hash tables whose
keys are pairs (one half from each of two small collections of MinHashes), so
12 + 12 halves serve 144 tables. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.llm.components import connected_components
from ridetime.llm.storage import row_key, stored
from ridetime.llm.text_bytes import BYTE_CODES, LOWER, Block, blocks, mixed, prefix_sums, runs, span_hashes
from ridetime.sources.tables import read_table

SHINGLE_WORDS = 5
#: Similarity from which documents are linked, unless the caller names another.
THRESHOLD_PERCENT = 85
#: At a similarity of 0.8, 12 halves of 3 hashes miss 4 pairs in 10,000.
HALVES = 12
HASHES_PER_HALF = 3
#: Documents compared at once; larger candidate groups are compared in pairs of blocks.
GROUP_BLOCK = 1000

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FOLDED = BYTE_CODES[LOWER]
_WEIGHTS = np.random.default_rng(5).integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEEDS = np.random.default_rng(11).integers(0, 1 << 63, (2, 2 * HALVES * HASHES_PER_HALF), dtype=np.uint64)


def shingle_sets(block: Block) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text. With fewer words than a
    shingle the whole sequence is one; without words the set is empty."""
    starts, ends, bounds = runs(block.data, block.offsets, ~_SPACE)
    words = span_hashes(prefix_sums(block.data, _FOLDED), starts, ends)
    full = max(len(words) - SHINGLE_WORDS + 1, 0)
    rolled = np.zeros(full, np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled += words[k : k + full] * _WEIGHTS[k]
    rolled = mixed(rolled)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(rolled[a : b - SHINGLE_WORDS + 1])
        elif b > a:
            yield mixed(np.sum(words[a:b] * _WEIGHTS[: b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield words[:0]


def minhash_halves(shingles: np.ndarray) -> np.ndarray:
    """The 2 * HALVES half keys of a non-empty set."""
    least = np.full(_SEEDS.shape[1], np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = (shingles[at : at + 4096, None] ^ _SEEDS[0]) * (_SEEDS[1] | np.uint64(1))
        np.minimum(least, part.min(axis=0), out=least)
    parts = mixed(least).reshape(2 * HALVES, HASHES_PER_HALF)
    return mixed((parts * _WEIGHTS[:HASHES_PER_HALF]).sum(axis=1, dtype=np.uint64))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, halves = [], [], []
        for block in blocks(batch.column("text")):
            for s in shingle_sets(block):
                sizes.append(len(s))
                sets.append(int(mixed(s.sum(keepdims=True) + np.uint64(len(s)))[0].astype(np.int64)) if len(s) else None)
                halves.append(minhash_halves(s).astype(np.int64) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("row"),
                pa.array(sizes, pa.int64()),
                pa.array(sets, pa.int64()),
                pa.array(halves, pa.list_(pa.int64())),
            ],
            ["doc_id", "row", "n_shingles", "shingle_set", "halves"],
        )


def signatures(documents: DataFrame) -> DataFrame:
    """(doc_id, row, n_shingles, shingle_set, halves) of every document:
    ``row`` its content key, ``shingle_set`` a hash equal for equal sets
    (null for the empty set)."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), row_key("doc_id", "text").alias("row"), "text")
    return rows.mapInArrow(
        _signatures, "doc_id long, row long, n_shingles long, shingle_set long, halves array<long>"
    )


def _candidate_groups(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """(row, hub): each distinct set that shares a table key with another,
    under the smallest set of that key. Two sets that share a key share a hub.

    Sets too small for any other set to reach the threshold are left out.
    """
    least = next(n for n in range(1, 1000) if 100 * n >= threshold_percent * (n + 1))
    keys = (
        sets.where(F.col("n_shingles") >= least)
        .select("row", F.posexplode(F.slice("halves", 1, HALVES)).alias("i", "left"), "halves")
        .select("row", "i", "left", F.posexplode(F.slice("halves", HALVES + 1, HALVES)).alias("j", "right"))
        .select("row", F.xxhash64("i", "left", "j", "right").alias("key"))
    )
    shared = stored(
        keys.groupBy("key").agg(F.min("row").alias("hub"), F.count("*").alias("n")).where("n > 1").select("key", "hub")
    )
    members = stored(keys.join(shared.hint("merge"), "key").select("row", "hub").distinct())
    # A hub that itself sits under a smaller hub passes its members on to it.
    upper = members.groupBy("row").agg(F.min("hub").alias("upper"))
    moved = members.join(upper.withColumnRenamed("row", "hub"), "hub")
    return moved.select("row", F.least("hub", "upper").alias("hub")).distinct()


def in_block_pairs(members: DataFrame, group: str, item: str, size: int) -> DataFrame:
    """Cut each group into blocks of about ``size`` items and send every item
    to each pair of blocks that holds its own, so that any two items of a
    group meet in a pair and no pair grows with the group. Adds ``task``."""
    sizes = stored(members.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64(item), F.col("blocks")).cast("int")
    return (
        members.join(sizes, group)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or other <> own")
        .withColumn("task", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
        .drop("own", "other", "blocks")
    )


def _local_links(rows: np.ndarray, sets: list[np.ndarray], threshold_percent: int) -> Iterator[tuple[int, int]]:
    """Links (row, smallest row) that connect whatever the threshold connects
    within one group."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    fresh = np.r_[True, values[1:] != values[:-1]]
    column = np.cumsum(fresh) - 1
    common = np.bincount(column) > 1
    kept = common[column]
    column, owners = (np.cumsum(common) - 1)[column[kept]], owners[kept]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        member = np.zeros((len(sets), min(4096, int(common.sum()) - first)), np.float32)
        member[owners[a:b], column[a:b] - first] = 1
        shared += member @ member.T
    shared = shared.astype(np.int64)
    linked = 100 * shared >= threshold_percent * (sizes[:, None] + sizes - shared)
    waiting = np.ones(len(sets), bool)
    for start in np.argsort(rows, kind="stable"):
        reached = np.zeros(len(sets), bool)
        frontier = np.array([start]) if waiting[start] else np.zeros(0, int)
        while len(frontier):
            reached[frontier] = True
            waiting[frontier] = False
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & waiting)
        for x in np.flatnonzero(reached).tolist():
            if rows[x] != rows[start]:
                yield int(rows[x]), int(rows[start])


def _confirmed(batches: Iterator[pa.RecordBatch], threshold_percent: int) -> Iterator[pa.RecordBatch]:
    """Links of consecutive groups; rows arrive sorted by task."""

    def links(group: dict[int, np.ndarray]) -> pa.RecordBatch:
        found = list(_local_links(np.array(list(group)), list(group.values()), threshold_percent)) if len(group) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    current, group = None, {}
    for batch in batches:
        tasks, rows = batch.column("task").to_numpy(), batch.column("row").to_numpy()
        for block in blocks(batch.column("text")):
            for at, s in enumerate(shingle_sets(block), block.first):
                if tasks[at] != current:
                    yield links(group)
                    current, group = tasks[at], {}
                group[int(rows[at])] = s
    yield links(group)


def near_duplicates(documents: DataFrame, threshold_percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Near-duplicate groups of ``documents`` (doc_id, text, any others), linked
    from a Jaccard similarity of ``threshold_percent`` (80 or more) percent.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Returns per row: doc_id, row (its content key), n_shingles,
    component_id (smallest doc_id of all rows it is connected to by links, its
    own included), kept (doc_id = component_id) and component (a number shared
    by exactly the rows that are connected; row for those without shingles).

    Null texts, and texts without words, have no shingles and link with
    nothing. Rows with equal sets are linked. A null doc_id is ignored in the
    minimum unless a group has no other. Further columns are ignored. An empty
    table gives an empty result.
    """
    rows = stored(signatures(documents))
    sets = stored(
        rows.where("shingle_set is not null")
        .groupBy("shingle_set")
        .agg(
            F.min("doc_id").alias("least_id"),
            F.min("row").alias("row"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("halves").alias("halves"),
        )
    )
    groups = stored(in_block_pairs(_candidate_groups(sets, threshold_percent), "hub", "row", GROUP_BLOCK))
    texts = documents.select(row_key("doc_id", "text").alias("row"), "text")
    links = (
        texts.join(groups.hint("merge"), "row")
        .select("task", "row", "text")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(partial(_confirmed, threshold_percent=threshold_percent), "a long, b long")
    )
    component = connected_components(links)
    labelled = sets.join(component, sets.row == component.node, "left").select(
        "shingle_set", "least_id", F.coalesce("component", "row").alias("component")
    )
    labelled = stored(labelled)
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = stored(labelled.join(least, "component").select("shingle_set", "component", "component_id"))
    return rows.join(named, "shingle_set", "left").select(
        "doc_id",
        "row",
        "n_shingles",
        F.when(F.col("shingle_set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("component", "row").alias("component"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each(documents: DataFrame, threshold_percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the one with
    the smallest doc_id. Fully repeated rows count once; all columns stay."""
    kept = near_duplicates(documents, threshold_percent).where("kept").groupBy("component").agg(F.min("row").alias("_row")).select("_row")
    rows = documents.withColumn("_row", row_key("doc_id", "text"))
    return rows.join(stored(kept).hint("merge"), "_row").dropDuplicates(["_row"]).select(*documents.columns)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the folder's documents: doc_id, n_shingles,
    component_id, kept."""
    return near_duplicates(read_table(spark, tables, "documents")).drop("row", "component")
