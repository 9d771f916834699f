"""Hard negatives for contrastive training, by exact packed products.

An anchor's positives are its best partners of the same label. Its hard
negatives are rows of other labels that score almost as well as a positive,
but not better. Scores are inner products of whole numbers. Several candidates
are packed into one wide whole number: their components are biased to be
positive and put into fields that no sum can overflow, so that one
multiplication per anchor component serves all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetime.llm.search import finite_vector
from ridetime.llm.storage import stored
from ridetime.llm.tiles import BLOCK_SCORES, matrix, meet

#: Whole numbers up to this many bits are exact in a double, which processors multiply fastest.
DOUBLE_BITS = 53
LONG = np.iinfo(np.int64)


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner product of every anchor with every candidate (rows of whole
    numbers), as int64. Results beyond 64 bits become the nearest one within."""
    if not anchors.size or not candidates.size:
        return np.zeros((len(anchors), len(candidates)), np.int64)
    width, a_bias, c_bias = anchors.shape[1], int(anchors.min()), int(candidates.min())
    most = width * (int(anchors.max()) - a_bias) * (int(candidates.max()) - c_bias)
    bits = max(most.bit_length(), 1)
    # Wider sums than a double holds are left to Python's own whole numbers.
    kind = np.float64 if bits <= DOUBLE_BITS else object
    fields = max(DOUBLE_BITS // bits, 1)
    a, c = anchors.astype(kind) - a_bias, candidates.astype(kind) - c_bias
    packed = np.zeros((-(-len(c) // fields), width), kind)
    for field in range(fields):
        part = c[field::fields]
        packed[: len(part)] += part * (1 << bits * field)
    sums = a @ packed.T
    if kind is not object:
        sums = sums.astype(np.int64)
    scores = np.empty((len(a), len(packed) * fields), sums.dtype)
    for field in range(fields):
        scores[:, field::fields] = sums >> bits * field & (1 << bits) - 1
    # (a + A) * (c + C) for biases A and C, without the product already known.
    back = c_bias * a.sum(axis=1)[:, None] + a_bias * c.sum(axis=1) + width * a_bias * c_bias
    if kind is object:
        return np.clip(scores[:, : len(c)] + back, LONG.min, LONG.max).astype(np.int64)
    return scores[:, : len(c)] + back.astype(np.int64)


def _score_blocks(anchors: pa.Table, candidates: pa.Table):
    """Blocks of anchors, as (first row, scores with all candidates)."""
    a, c = matrix(anchors["vector"]), matrix(candidates["vector"])
    step = max(BLOCK_SCORES // len(c), 1)
    for first in range(0, len(a), step):
        yield first, packed_products(a[first : first + step], c)


def _table(columns: dict[str, list[np.ndarray]]) -> pa.Table:
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in columns.items()})


def _best_partners(count: int):
    def best(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        out: dict[str, list] = {"anchor_id": [], "positive_id": [], "positive_score": []}
        if not len(anchors) or not len(candidates):
            return _table(out)
        own, ids = anchors["anchor_id"].to_numpy(), candidates["vec_id"].to_numpy()
        for first, scores in _score_blocks(anchors, candidates):
            for anchor, line in zip(own[first : first + len(scores)], scores):
                others = np.flatnonzero(ids != anchor)
                if len(others) > count:
                    least = -np.partition(-line[others], count - 1)[count - 1]
                    others = others[line[others] >= least]
                others = others[np.lexsort((ids[others], -line[others]))[:count]]
                out["anchor_id"].append(np.full(len(others), anchor))
                out["positive_id"].append(ids[others])
                out["positive_score"].append(line[others])
        return _table(out)

    return best


def _close_negatives(count: int, least_percent: int):
    def close(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        out: dict[str, list] = {"anchor_id": [], "positive_score": [], "negative_id": [], "negative_score": []}
        if not len(anchors) or not len(candidates):
            return _table(out)
        own, labels = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
        reached = anchors["reached"].to_pylist()
        ids, others = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
        for first, scores in _score_blocks(anchors, candidates):
            for at, line in enumerate(scores, first):
                least = -(-least_percent * min(reached[at]) // 100)
                near = np.flatnonzero((line >= least) & (line <= max(reached[at])) & (others != labels[at]))
                near = near[np.lexsort((ids[near], -line[near]))]
                for positive in reached[at]:
                    start = np.searchsorted(-line[near], -positive)
                    found = near[start : start + count]
                    found = found[line[found] >= -(-least_percent * positive // 100)]
                    out["anchor_id"].append(np.full(len(found), own[at]))
                    out["positive_score"].append(np.full(len(found), positive))
                    out["negative_id"].append(ids[found])
                    out["negative_score"].append(line[found])
        return _table(out)

    return close


def _first(rows: DataFrame, count: int, group: list[str], score: str, tie: str) -> DataFrame:
    order = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), tie))
    return rows.withColumn("rank", order).where(F.col("rank") <= count)


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``anchors`` has anchor_id, label and vector, ``vectors`` has vec_id, label
    and vector: labels are whole numbers, vectors arrays of whole numbers. An
    anchor's positives are the ``positives`` best other rows of its label;
    their negatives are the ``negatives`` best rows of other labels that score
    at most as high and at least ``least_percent`` percent of it. Higher scores
    come first, equal ones by smaller id. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score.

    Rows with a null id or label, and vectors that are null, empty or hold a
    null, take no part; vectors meet only those of their own length. Of rows
    that share an id the one with the smallest label and vector counts. An
    anchor never meets its own id. Anchors without positives, and positives
    with a negative score or without such negatives, give no row. Further
    columns are ignored; empty tables give an empty result.
    """

    def usable(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.select(name, F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))
        rows = rows.where(F.col(name).isNotNull() & F.col("label").isNotNull() & finite_vector("vector"))
        return stored(rows.groupBy(name).agg(F.min(F.struct("label", "vector")).alias("r")).select(name, "r.*", F.size("r.vector").alias("size")))

    anchors, vectors = usable(anchors, "anchor_id"), usable(vectors, "vec_id")
    ids = ("anchor_id", "vec_id")
    found = meet(anchors, vectors, ["label", "size"], ids, _best_partners(positives), "anchor_id long, positive_id long, positive_score long")
    partners = stored(_first(found, positives, ["anchor_id"], "positive_score", "positive_id").drop("rank"))
    reached = partners.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set("positive_score").alias("reached"))
    close = meet(
        stored(anchors.join(reached, "anchor_id")),
        vectors,
        ["size"],
        ids,
        _close_negatives(negatives, least_percent),
        "anchor_id long, positive_score long, negative_id long, negative_score long",
    )
    hardest = _first(close, negatives, ["anchor_id", "positive_score"], "negative_score", "negative_id")
    return partners.join(hardest, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def negatives_of_embeddings(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every 100th row of a table with vec_id, label and
    embedding. Components become whole numbers, floor(256 * x); rows with a
    component that is not finite take no part."""
    whole = F.transform("embedding", lambda x: F.floor(F.when(F.abs(x) < float("inf"), x.cast("double")) * 256))
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", whole.alias("vector"))
    return hard_negatives(vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "anchor_id"), vectors)
