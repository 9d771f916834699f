"""Exact top-k search by inner product with a ball tree in every shard.

The vectors are cut into shards, each small enough for one task, and a tree of
balls is built over each. A query enters a ball only if the largest inner
product that the ball allows can still beat its current k-th score; the better
ball is entered first. Every query is first answered in one shard, and the
k-th score found there is handed to all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetime.llm.storage import stored
from ridetime.sources.tables import read_table

SHARD_VECTORS = 16_384
QUERY_BLOCK = 4096
LEAF_VECTORS = 256
NO_ID = np.iinfo(np.int64).max


def finite_vector(vector: str) -> Column:
    """True for vectors that are not null or empty and hold only finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


class BallTree:
    """Balls around halves of halves of the vectors, down to small leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.centre = vectors.mean(axis=0)
        away = np.sqrt(((vectors - self.centre) ** 2).sum(axis=1))
        self.radius = away.max()
        self.halves: list[BallTree] = []
        if len(ids) > LEAF_VECTORS and self.radius > 0:
            far = vectors[away.argmax()]
            other = vectors[((vectors - far) ** 2).sum(axis=1).argmax()]
            order = np.argsort(vectors @ (other - far), kind="stable")
            middle = len(order) // 2
            self.halves = [BallTree(ids[part], vectors[part]) for part in (order[:middle], order[middle:])]

    def bound(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """No vector in the ball has a larger inner product with the query."""
        most = queries @ self.centre + norms * self.radius
        return most + 1e-9 * (np.abs(most) + norms * self.radius + 1)


class Search:
    """The best k of each query so far, and the scores to beat."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> None:
        self.query_ids, self.queries, self.k = ids, queries, k
        self.norms = np.sqrt((queries**2).sum(axis=1))
        self.least = least.copy()
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), NO_ID)

    def visit(self, tree: BallTree, asking: np.ndarray) -> None:
        """Search ``tree`` for the queries ``asking`` that may still gain."""
        asking = asking[tree.bound(self.queries[asking], self.norms[asking]) >= self.least[asking]]
        if not len(asking):
            return
        if tree.halves:
            first, second = tree.halves
            nearer = first.bound(self.queries[asking], self.norms[asking]) >= second.bound(self.queries[asking], self.norms[asking])
            for group, order in ((asking[nearer], (first, second)), (asking[~nearer], (second, first))):
                for half in order:
                    self.visit(half, group)
            return
        for at in range(0, len(tree.ids), LEAF_VECTORS):
            ids = tree.ids[at : at + LEAF_VECTORS]
            scores = self.queries[asking] @ tree.vectors[at : at + LEAF_VECTORS].T
            scores[self.query_ids[asking][:, None] == ids] = -np.inf
            scores = np.concatenate([self.scores[asking], scores], axis=1)
            known = np.concatenate([self.found[asking], np.broadcast_to(ids, (len(asking), len(ids)))], axis=1)
            best = np.lexsort((known, -scores), axis=1)[:, : self.k]
            self.scores[asking] = np.take_along_axis(scores, best, axis=1)
            self.found[asking] = np.take_along_axis(known, best, axis=1)
            self.least[asking] = np.maximum(self.least[asking], self.scores[asking, -1])


def _searched(k: int):
    def search(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = BallTree(vectors["vec_id"].to_numpy(), np.stack(vectors["vector"]).astype(float))
        task = Search(queries["query_id"].to_numpy(), np.stack(queries["vector"]).astype(float), queries["least"].to_numpy(float), k)
        task.visit(tree, np.arange(len(queries)))
        row, rank = np.nonzero(np.isfinite(task.scores))
        return pd.DataFrame({"query_id": task.query_ids[row], "vec_id": task.found[row, rank], "score": task.scores[row, rank]})

    return search


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k vectors with the largest inner product for each query.

    ``queries`` has query_id and vector, ``vectors`` vec_id and vector (arrays
    of double). Returns query_id, rank (from 1), vec_id and score; equal scores
    go to the smaller vec_id. A query never finds the vector with its own id,
    and finds all others if they are fewer than k. Rows without an id, and
    vectors that are null, empty or not finite, take no part; vectors meet only
    queries of their own length. Scores are exact for whole numbers below 2**53.
    Repeated queries count once; repeated vectors each take a rank.
    """
    queries = queries.where(finite_vector("vector") & F.col("query_id").isNotNull()).select("query_id", "vector").dropDuplicates(["query_id"])
    vectors = vectors.where(finite_vector("vector") & F.col("vec_id").isNotNull()).select("vec_id", "vector")
    queries, vectors = stored(queries), stored(vectors.withColumn("size", F.size("vector")))
    shards = vectors.count() // SHARD_VECTORS + 1
    blocks = queries.count() // QUERY_BLOCK + 1
    # Every query block meets every shard once; neither side grows in a task.
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards))).withColumn(
        "block", F.explode(_numbers(blocks))
    )
    queries = queries.withColumn("size", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    keys = ["size", "shard", "block"]

    def search(asked: DataFrame) -> DataFrame:
        return asked.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInPandas(_searched(k), "query_id long, vec_id long, score double")

    home = F.pmod(F.xxhash64("query_id", F.lit(3)), F.lit(shards))
    found = stored(search(queries.withColumn("shard", home).withColumn("least", F.lit(float("-inf")))))
    if shards > 1:
        reached = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(float("-inf")).alias("least"))
        others = (
            queries.join(reached, "query_id", "left")
            .withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
            .withColumn("shard", F.explode(_numbers(shards)))
            .where(F.col("shard") != home)
        )
        found = found.unionByName(search(others))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 best partners of every 50th embedding among all others.

    Components are turned into whole numbers, floor(256 * x), which makes
    scores exact and reproducible.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.when(F.abs(x) < float("inf"), x.cast("double")) * 256).cast("double"))
    vectors = read_table(spark, tables, "embeddings").select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    queries = vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return top_inner_products(queries, vectors, 5).withColumn("score", F.col("score").cast("long"))
