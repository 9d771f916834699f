"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a sample is cut into partitions of equal size that keep
neighbours together. A small network learns to tell the partitions in which a
vector's neighbours lie. Every vector is stored in its most probable
partition; a query visits as many of its most probable ones as held-back
sample vectors needed, and all vectors found there are ranked exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetime.llm.search import finite_vector
from ridetime.llm.storage import stored
from ridetime.llm.tiles import BLOCK_SCORES, matrix, meet
from ridetime.sources.tables import read_table

#: Vectors from which the partitions are learned, about; all others are only assigned.
SAMPLE_VECTORS = 16_384
#: Vectors for each partition, until there are MOST_PARTITIONS.
PARTITION_VECTORS = 2048
MOST_PARTITIONS = 256
NEIGHBOURS = 10
#: Part of the held-back neighbours that the visited partitions must hold.
SHARE_REACHED = 0.94
#: Partitions that each query visits at least: its neighbours may lie beyond a border.
LEAST_VISITS = 2
HIDDEN = 128
PASSES = 8


class Router(NamedTuple):
    """Weights and biases of two layers, and how many partitions to visit."""

    layers: list[tuple[np.ndarray, np.ndarray]]
    visits: int

    def scores(self, unit: np.ndarray) -> np.ndarray:
        (w1, b1), (w2, b2) = self.layers
        return np.maximum(unit @ w1 + b1, 0) @ w2 + b2


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small numbers stay finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def neighbour_graph(unit: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of each row of unit vectors."""
    out = np.empty((len(unit), k), np.int64)
    step = max(BLOCK_SCORES // len(unit), 1)
    for first in range(0, len(unit), step):
        near = unit[first : first + step] @ unit.T
        rows = np.arange(len(near))
        near[rows, first + rows] = -np.inf
        out[first : first + step] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def _halves(graph: np.ndarray, members: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Cut ``members`` into equal halves with few links between them: by the
    slowest mode of the graph, then by swapping the rows that gain most."""
    place = np.full(len(graph), -1)
    place[members] = np.arange(len(members))
    a, b = np.repeat(np.arange(len(members)), graph.shape[1]), place[graph[members]].ravel()
    a, b = a[b >= 0], b[b >= 0]
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    degree = np.maximum(np.bincount(a, minlength=len(members)), 1)
    mode = rng.normal(size=len(members))
    for _ in range(60):
        mode -= (mode * degree).sum() / degree.sum()
        mode = mode + np.bincount(a, mode[b], len(members)) / degree
        mode /= np.abs(mode).max()
    side = np.zeros(len(members), bool)
    side[np.argsort(mode, kind="stable")[len(members) // 2 :]] = True
    for _ in range(20):
        gain = np.bincount(a, np.where(side[a] != side[b], 1.0, -1.0), len(members))
        left, right = (part[np.argsort(-gain[part], kind="stable")] for part in (np.flatnonzero(~side), np.flatnonzero(side)))
        size = min(len(left), len(right))
        # Half of the gainful swaps at a time: neighbours that swap together gain nothing.
        swaps = -(-int((gain[left[:size]] + gain[right[:size]] > 0).sum()) // 2)
        if not swaps:
            break
        side[left[:swaps]], side[right[:swaps]] = True, False
    return members[~side], members[side]


def balanced_partitions(graph: np.ndarray, partitions: int) -> np.ndarray:
    """Partition number of each row of the graph; ``partitions`` is a power of 2."""
    rng = np.random.default_rng(7)
    parts = [np.arange(len(graph))]
    while len(parts) < partitions:
        parts = [half for part in parts for half in _halves(graph, part, rng)]
    out = np.empty(len(graph), np.int64)
    for number, part in enumerate(parts):
        out[part] = number
    return out


def fit_router(vectors: np.ndarray, partitions: int) -> Router:
    """Learn partitions from a sample, and how many of them a query must visit."""
    rng = np.random.default_rng(11)
    unit = _unit(vectors).astype(np.float32)
    graph = neighbour_graph(unit, min(NEIGHBOURS, len(unit) - 1))
    owner = balanced_partitions(graph, partitions)
    wanted = np.zeros((len(unit), partitions), np.float32)
    np.add.at(wanted, (np.repeat(np.arange(len(unit)), graph.shape[1]), owner[graph].ravel()), 1 / (graph.shape[1] + 1))
    wanted[np.arange(len(unit)), owner] += 1 / (graph.shape[1] + 1)
    held = rng.random(len(unit)) < 0.125
    learned = np.flatnonzero(~held)
    weights = [
        rng.normal(size=(unit.shape[1], HIDDEN)).astype(np.float32) * np.float32(2**0.5),
        np.zeros(HIDDEN, np.float32),
        rng.normal(size=(HIDDEN, partitions)).astype(np.float32) * np.float32(HIDDEN**-0.5),
        np.zeros(partitions, np.float32),
    ]
    means, squares, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(PASSES):
        order = rng.permutation(learned)
        for first in range(0, len(order), 256):
            rows, step = order[first : first + 256], step + 1
            hidden = np.maximum(unit[rows] @ weights[0] + weights[1], 0)
            logits = hidden @ weights[2] + weights[3]
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
            back = (error @ weights[2].T) * (hidden > 0)
            slopes = [unit[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for i, slope in enumerate(slopes):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.99 * squares[i] + 0.01 * slope**2
                weights[i] = weights[i] - 0.003 * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
    router = Router([(weights[0], weights[1]), (weights[2], weights[3])], partitions)
    stored_in = router.scores(unit).argmax(axis=1)
    rank = np.argsort(np.argsort(-router.scores(unit[held]), axis=1), axis=1)
    needed = np.take_along_axis(rank, stored_in[graph[held]], axis=1) + 1
    visits = int(np.quantile(needed, SHARE_REACHED, method="higher")) if needed.size else partitions
    return router._replace(visits=min(max(visits, LEAST_VISITS), partitions))


def learn_partitions(vectors: DataFrame, count: int) -> Router | None:
    """Router for ``count`` vectors of one length; None if one partition will do."""
    partitions = 1
    while partitions < MOST_PARTITIONS and partitions * PARTITION_VECTORS < count:
        partitions *= 2
    if partitions == 1:
        return None
    draw = F.pmod(F.xxhash64("vec_id", F.lit(29)), F.lit(1 << 30)) / float(1 << 30)
    sample = matrix(vectors.where(draw < SAMPLE_VECTORS / count).select("vector").toArrow()["vector"])
    return fit_router(sample, partitions)


def _nearest(k: int):
    def nearest(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(queries) and len(vectors):
            own, ids = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy()
            q, v = _unit(matrix(queries["vector"])), _unit(matrix(vectors["vector"]))
            step = max(BLOCK_SCORES // len(v), 1)
            for first in range(0, len(q), step):
                near = q[first : first + step] @ v.T
                near[own[first : first + step, None] == ids] = -np.inf
                for query, line in enumerate(near, first):
                    # The product's last digits depend on a vector's place, so close calls are computed anew.
                    least = -np.partition(-line, min(k, len(line)) - 1)[min(k, len(line)) - 1]
                    close = np.flatnonzero((line >= least - 1e-12) & (line > -np.inf))
                    exact = (v[close] * q[query]).sum(axis=1)
                    best = np.lexsort((ids[close], -exact))[:k]
                    for column, values in zip(out, (np.full(len(best), own[query]), ids[close[best]], exact[best])):
                        column.append(values)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out))))

    return nearest


def approximate_neighbours(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest cosine found for each query.

    ``queries`` has query_id and vector, ``vectors`` vec_id and vector (arrays
    of numbers). Returns query_id, rank (from 1), vec_id and score, the cosine
    in double precision; equal scores go to the smaller vec_id. Every vector is
    searched for, but a query sees only its most probable partitions, so some
    neighbours may be missed; each query still gets k rows, or all others if
    they are fewer. Up to PARTITION_VECTORS vectors the search is exact.

    Rows with a null id, and vectors that are null, empty, all zero or not
    finite, take no part. Vectors meet only queries of their own length; the
    partitions serve the commonest length, and others are compared with all of
    theirs. Of rows that share an id the smallest vector counts. A query never
    finds its own id. Further columns are ignored; empty tables give an empty
    result.
    """

    def usable(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.select(name, F.col("vector").cast("array<double>").alias("vector"))
        rows = rows.where(F.col(name).isNotNull() & finite_vector("vector") & F.exists("vector", lambda x: x != 0))
        return stored(rows.groupBy(name).agg(F.min("vector").alias("vector")))

    queries, vectors = usable(queries, "query_id"), usable(vectors, "vec_id")
    lengths = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    common, count = (lengths["size"], lengths["count"]) if lengths else (0, 0)
    fitting = vectors.where(F.size("vector") == common)
    router = learn_partitions(fitting, count)
    if router is None:
        vectors, queries = (rows.withColumn("part", -F.size("vector")) for rows in (vectors, queries))
    else:
        vectors, queries = _routed(queries, vectors, router, common, k)
    found = meet(queries, vectors, ["part"], ("query_id", "vec_id"), _nearest(k), "query_id long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _routed(queries: DataFrame, vectors: DataFrame, router: Router, common: int, k: int) -> tuple[DataFrame, DataFrame]:
    """Vectors with the partition that holds them, and queries once for each
    partition they visit. Vectors of another length than ``common`` share one
    partition for each length."""
    shared = queries.sparkSession.sparkContext.broadcast(router)

    def order_of(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        fits = pc.equal(pc.list_value_length(batch), common)
        unit = _unit(batch.filter(fits).flatten().to_numpy(zero_copy_only=False).reshape(-1, common))
        return np.flatnonzero(fits.to_numpy(zero_copy_only=False)), shared.value.scores(unit.astype(np.float32))

    @F.arrow_udf("int")
    def home(batch: pa.Array) -> pa.Array:
        part = -pc.list_value_length(batch).to_numpy(zero_copy_only=False).astype(np.int32)
        at, scores = order_of(batch)
        part[at] = scores.argmax(axis=1)
        return pa.array(part, pa.int32())

    vectors = stored(vectors.withColumn("part", home("vector")))
    # One row for each partition, of which there are at most MOST_PARTITIONS.
    held = np.zeros(len(router.layers[1][1]), np.int64)
    for row in vectors.where("part >= 0").groupBy("part").count().collect():
        held[row["part"]] = row["count"]

    @F.arrow_udf("array<int>")
    def visited(batch: pa.Array) -> pa.Array:
        parts = [np.array([-n], np.int32) for n in pc.list_value_length(batch).to_pylist()]
        for at, scores in zip(*order_of(batch)):
            order = np.argsort(-scores, kind="stable")
            # Small partitions do not count until k others can be found.
            enough = int(np.searchsorted(np.cumsum(held[order]), k + 1)) + 1
            parts[at] = order[: max(shared.value.visits, enough)].astype(np.int32)
        return pa.array(parts, pa.list_(pa.int32()))

    return vectors, queries.withColumn("part", F.explode(visited("vector")))


def neighbours_of_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one of the folder."""
    vectors = read_table(spark, tables, "embeddings").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    return approximate_neighbours(vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id"), vectors, 5)
