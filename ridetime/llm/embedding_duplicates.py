"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its hash is
the coordinate axis it then lies closest to. Several such hashes make a bucket
of one table. Every vector also enters the buckets it nearly fell into
(multiprobe), and all pairs that share a bucket are verified by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.llm.components import connected_components
from ridetime.llm.search import finite_vector
from ridetime.llm.storage import stored
from ridetime.sources.tables import read_table

MIN_COSINE = 0.98
TABLES = 6
HASHES_PER_TABLE = 2
#: Buckets that a vector enters in each table.
PROBES = 3
#: Vectors of a bucket compared at once.
BUCKET_BLOCK = 1000


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row (their length a power of 2)."""
    span = 1
    while span < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, span)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
        span *= 2
    return x / np.sqrt(x.shape[1])


def probed_buckets(vectors: np.ndarray) -> np.ndarray:
    """For each unit vector, PROBES buckets of every table: the closest axes of
    all its hashes, and those where the hash with the closest contest takes its
    runner-up instead."""
    width = 1 << max(1, int(vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(width).choice([-1.0, 1.0], (TABLES, HASHES_PER_TABLE, 3, width))
    out = np.zeros((len(vectors), TABLES, PROBES), np.int64)
    rows = np.arange(len(vectors))
    for table in range(TABLES):
        axes, gaps = [], []
        for sign in signs[table]:
            x = padded
            for flip in sign:
                x = _hadamard(x * flip)
            order = np.argsort(-np.abs(x), axis=1)[:, :PROBES]
            size = np.take_along_axis(x, order, axis=1)
            axes.append(2 * order + (size < 0))
            gaps.append(np.abs(size[:, :1]) - np.abs(size))
        # One hash at a time gives way; the smallest losses come first.
        loss = np.stack([gap[:, k] for gap in gaps for k in range(1, PROBES)], axis=1)
        choice = np.argsort(loss, axis=1)[:, : PROBES - 1]
        for probe in range(PROBES):
            code = np.full(len(vectors), table, np.int64)
            for h in range(HASHES_PER_TABLE):
                runner = 0 if probe == 0 else np.where(choice[:, probe - 1] // (PROBES - 1) == h, choice[:, probe - 1] % (PROBES - 1) + 1, 0)
                code = code * 2 * width + axes[h][rows, runner]
            out[:, table, probe] = code
    return out.reshape(len(vectors), -1)


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets: list[np.ndarray | None] = [None] * len(batch)
        vectors = [np.asarray(v.values, float) for v in batch.column("vector")]
        for size in {len(v) for v in vectors}:
            at = [i for i, v in enumerate(vectors) if len(v) == size]
            for i, found in zip(at, probed_buckets(np.stack([vectors[i] / np.sqrt((vectors[i] ** 2).sum()) for i in at]))):
                buckets[i] = found
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("label"), batch.column("vector"), pa.array(buckets, pa.list_(pa.int64()))],
            ["node", "label", "vector", "buckets"],
        )


def _compare(rows: dict[str, list]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (i, j), i < j, of one task that reach the cosine and whose first
    common bucket is the task's own, and the number of rows."""
    vectors = np.stack(rows["vector"])
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    i, j = np.nonzero(np.triu(vectors @ vectors.T >= MIN_COSINE, 1))
    # Two blocks of one bucket meet in one task only when they differ.
    side = np.array(rows["own"])
    apart = (side[i] != side[j]) | (rows["own"][0] == rows["other"][0])
    i, j = i[apart], j[apart]
    buckets = np.stack(rows["buckets"])
    common = np.full(len(i), np.iinfo(np.int64).max)
    for a in range(0, buckets.shape[1], PROBES):
        for b in range(a, a + PROBES):
            for c in range(a, a + PROBES):
                equal = buckets[i, b] == buckets[j, c]
                common[equal] = np.minimum(common[equal], buckets[i[equal], b])
    first = common == rows["bucket"][0]
    return i[first], j[first], side


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector of a task: how many copies of others it is linked to,
    and one smaller vector that it hangs together with."""
    names = ("node", "copies", "own", "other", "bucket", "vector", "buckets")

    def links(rows: dict[str, list]) -> pa.RecordBatch:
        nodes = np.array(rows["node"], np.int64)
        if len(nodes) < 2:
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, ["a", "b", "n"])
        i, j, _ = _compare(rows)
        copies = np.array(rows["copies"], float)
        n = (np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))).astype(np.int64)
        least = nodes.copy()
        while True:
            before = least.copy()
            np.minimum.at(least, i, before[j])
            np.minimum.at(least, j, before[i])
            if (least == before).all():
                break
        some = n > 0
        return pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(least[some]), pa.array(n[some])], ["a", "b", "n"])

    current, rows = None, {name: [] for name in names}
    for batch in batches:
        tasks = batch.column("task").to_pylist()
        columns = {name: batch.column(name).to_pylist() for name in names[:5]}
        columns |= {"vector": [np.asarray(v.values, float) for v in batch.column("vector")], "buckets": [np.asarray(v.values) for v in batch.column("buckets")]}
        for at, task in enumerate(tasks):
            if task != current:
                yield links(rows)
                current, rows = task, {name: [] for name in names}
            for name in names:
                rows[name].append(columns[name][at])
    yield links(rows)


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least 0.98.

    ``vectors`` has vec_id, label and embedding (an array of numbers). Returns
    per row: vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id reachable by links, its own included) and kept (vec_id =
    component_id). Rows with a null label, and vectors that are null, empty,
    all zero or not finite, link with nothing. Equal vectors are compared once
    and counted as often as they occur. Vectors of different length never
    link. Further columns are ignored; an empty table gives an empty result.
    """
    usable = finite_vector("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label"), F.transform("embedding", lambda x: x.cast("double")).alias("vector")
    ).withColumn("node", F.when(usable, F.xxhash64("label", "vector")))
    classes = stored(
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    )
    probed = stored(
        classes.select("node", F.xxhash64("label").alias("label"), "vector").mapInArrow(
            _probe, "node long, label long, vector array<double>, buckets array<long>"
        )
    )
    entered = probed.select("node", "label", F.size("vector").alias("size"), F.explode("buckets").alias("bucket"))
    sizes = stored(
        entered.groupBy("label", "size", "bucket").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BUCKET_BLOCK))
    )
    # Large buckets are cut into blocks, and every pair of blocks is one task.
    tasks = (
        entered.join(sizes, ["label", "size", "bucket"])
        .withColumn("own", F.pmod("node", "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("node", "bucket", "own", "other", F.xxhash64("label", "size", "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
    )
    found = stored(
        stored(tasks)
        .join(probed.select("node", "vector", "buckets"), "node")
        .join(classes.select("node", "copies"), "node")
        .repartition("task")
        .sortWithinPartitions("task", F.col("own") == F.col("other"))
        .mapInArrow(_linked, "a long, b long, n long")
    )
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("linked"))
    named = (
        classes.join(counts, "node", "left")
        .join(connected_components(found), "node", "left")
        .select("node", "least_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    named = stored(named)
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = stored(named.join(least, "component").select("node", "n_links", "component_id"))
    own = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (
        rows.select("vec_id", "node")
        .join(named, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate embeddings of the folder: vec_id, n_links, component_id, kept."""
    return near_duplicate_vectors(read_table(spark, tables, "embeddings"))
