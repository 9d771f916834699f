"""Hard negatives and routed neighbours against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridetime.llm import hard_negatives, routed_search, tiles
from ridetime.llm.storage import stored

COLUMNS = "vec_id long, label int, vector array<double>, _left int, part string"


def labelled(count: int = 240) -> list[tuple]:
    """Ties, copies, a hot label and unusable rows."""
    rng = np.random.default_rng(3)
    rows = [(i, 0 if i % 3 else i % 5, [float(x) for x in rng.integers(-9, 12, 6)], 1, "x") for i in range(count)]
    rows += [(1000 + i, i % 2, rows[0][2], 1, None) for i in range(30)]
    odd = [(2000, None, rows[0][2]), (2010, 1, None), (2020, 1, []), (2030, 1, [None] * 6), (2040, 0, [1.0, 2.0]), (2050, 1, [3.0, 1.0]), (2060, 1, [0.0] * 6)]
    return rows + [(*row, 1, None) for row in odd] + [rows[20]] * 2


def hardest(rows: list[tuple]) -> list[tuple]:
    use = {r[0]: (r[1], np.array(r[2])) for r in rows if r[0] is not None and r[1] is not None and r[2] and None not in r[2]}
    out = []
    for i, (label, vector) in use.items():
        scores = sorted((-int(vector @ v), j, m) for j, (m, v) in use.items() if j != i and len(v) == len(vector))
        for low, j, _ in [s for s in scores if s[2] == label][:5] if i % 20 == 0 else []:
            near = [s for s in scores if s[2] != label and 80 * -low <= 100 * -s[0] <= 100 * -low][:5]
            out += [(i, j, rank, other, -low, -s) for rank, (s, other, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("tile", [16_384, 40])
def test_hard_negatives_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(tiles, "TILE_ROWS", tile)
    vectors = spark.createDataFrame(labelled(), COLUMNS)
    anchors = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "anchor_id")
    got = sorted(map(tuple, hard_negatives.hard_negatives(anchors, vectors).collect()))
    assert got == hardest(labelled()) and len(got) > 60
    assert hard_negatives.hard_negatives(anchors.limit(0), vectors).count() == 0
    assert hard_negatives.hard_negatives(anchors, vectors.limit(0)).count() == 0


def test_components_become_whole_numbers(spark):
    rows = [(0, 1, [0.5, -0.001]), (1, 1, [0.5, 0.0]), (2, 2, [0.499, 0.0]), (3, 2, [float("nan"), 0.0]), (4, 2, [0.5, float("inf")]), (5, None, [0.5, 0.0])]
    got = hard_negatives.negatives_of_embeddings(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"))
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 128 * 128, 128 * 127)]


@pytest.mark.parametrize("size", [1, 255, 1 << 20, 1 << 29, 1 << 40])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(1)
    a, c = rng.integers(-size, size + 1, (7, 5)), rng.integers(-size, size + 1, (11, 5))
    want = [[min(max(sum(int(x) * int(y) for x, y in zip(p, q)), -(2**63)), 2**63 - 1) for q in c] for p in a]
    assert hard_negatives.packed_products(a, c).tolist() == want


def cosines(rows: list[tuple], k: int) -> dict[int, list[tuple]]:
    use = {r[0]: np.array(r[2]) for r in rows if r[2] and None not in r[2] and any(r[2])}
    out = {}
    for i, v in use.items():
        if i % 20 == 0:
            near = sorted((-round(float(v @ w / np.linalg.norm(v) / np.linalg.norm(w)), 9), j) for j, w in use.items() if j != i and len(w) == len(v))
            out[i] = [(j, -s) for s, j in near[:k]]
    return out


@pytest.mark.parametrize("tile", [16_384, 40])
def test_few_vectors_are_searched_exactly(spark, monkeypatch, tile):
    monkeypatch.setattr(tiles, "TILE_ROWS", tile)
    vectors = spark.createDataFrame(labelled(), COLUMNS)
    queries = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    got: dict[int, list] = {}
    for r in routed_search.approximate_neighbours(queries, vectors, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
        assert r["rank"] == len(got[r.query_id])
    assert got == {i: near for i, near in cosines(labelled(), 5).items() if near}
    assert routed_search.approximate_neighbours(queries, vectors.limit(0), 5).count() == 0


def test_routed_queries_find_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(routed_search, "PARTITION_VECTORS", 200)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(41, 16))
    rows = [(i, 0, (centres[i % 41] + rng.normal(size=16) * 0.3).tolist(), 1, None) for i in range(3000)]
    rows += [(5000, 0, [1.0, 2.0], 1, None), (5001, 0, [2.0, 1.0], 1, None)]
    vectors = spark.createDataFrame(rows, COLUMNS)
    router = routed_search.fit_router(np.array([r[2] for r in rows[:3000]]), 16)
    assert router.visits <= 6  # of 16: the search skips most vectors
    queries = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    found = {(r.query_id, r.vec_id) for r in routed_search.approximate_neighbours(queries, vectors, 5).collect()}
    want = {(i, j) for i, near in cosines(rows, 5).items() for j, _ in near}
    assert len(found) == len(want) and len(found & want) >= 0.9 * len(want)
    assert (5000, 5001) in found


def test_partitions_are_balanced_and_keep_neighbours_together():
    rng = np.random.default_rng(8)
    unit = routed_search._unit((rng.normal(size=(8, 12))[np.arange(800) % 8] + rng.normal(size=(800, 12)) * 0.2))
    graph = routed_search.neighbour_graph(unit, 10)
    parts = routed_search.balanced_partitions(graph, 8)
    assert np.bincount(parts).tolist() == [100] * 8
    assert (parts[graph] == parts[:, None]).mean() > 0.9


def test_rows_that_visit_many_parts_are_not_sent_to_every_task(spark):
    vector = F.array(*map(F.rand, range(64))).alias("vector")
    rows = spark.range(4000).select(F.col("id").alias("vec_id"), (F.col("id") % 64).cast("int").alias("part"), vector)
    vectors = stored(rows)
    asked = stored(rows.where("vec_id % 10 = 0"))
    queries = asked.select(F.col("vec_id").alias("query_id"), "vector", F.explode(F.array(*map(F.lit, range(64)))).alias("part"))
    met = tiles.meet(queries, vectors, ["part"], ("query_id", "vec_id"), lambda left, right: left, "query_id long")
    joins = [line for line in met._jdf.queryExecution().executedPlan().toString().splitlines() if "HashJoin [coalesce(part" in line]
    assert len(joins) == 2 and all("BuildRight" in line for line in joins)
