"""Graph search against the exact order of all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from millrace.llm import neighbour_graph


def exact(rows: list[tuple], query_id: int, vector: list[float], k: int) -> list[tuple]:
    scores = {(i, tuple(v)): sum(a * b for a, b in zip(vector, v)) for i, v in rows if i != query_id}
    return sorted(((score, i) for (i, _), score in scores.items()), key=lambda x: (-x[0], x[1]))[:k]


def test_most_nearest_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "NEIGHBOURHOOD", 128)
    monkeypatch.setattr(neighbour_graph, "AT_A_TIME", 50)
    monkeypatch.setattr(neighbour_graph, "QUERY_BLOCK", 16)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16))
    values = (centres[rng.integers(0, 12, 1500)] + rng.standard_normal((1500, 16)) * 0.6) * rng.uniform(0.2, 3, (1500, 1))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = neighbour_graph.nearest_neighbours(table, table.where("vec_id % 50 = 0"), 10).collect()
    found = 0
    for query in range(0, 1500, 50):
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        assert all(r.score == pytest.approx(float(values[query] @ values[r.vec_id]), abs=1e-9) for r in mine)
        found += len({r.vec_id for r in mine} & {i for _, i in exact(rows, query, rows[query][1], 10)})
    assert found >= 0.9 * 300


def test_odd_rows_and_large_groups_of_equal_vectors(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [1.0, 2.0, 0.5]) for i in range(400)] + [(1000 + i, [float(x) for x in rng.standard_normal(3)]) for i in range(20)]
    odd = [(1, rows[1][1]), (2000, None), (2001, [0.0] * 3), (2002, [1.0, None, 1.0]), (2003, [float("nan"), 1.0, 1.0]),
           (2004, [float("inf"), 1.0, 1.0]), (2005, [1.0]), (2006, []), (None, [9.0] * 3)]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows + odd], "vec_id long, vector array<double>, id int, block int")
    queries = table.where("vec_id in (1, 3, 1003, 2000, 2001, 2005) or vec_id is null")
    got = neighbour_graph.nearest_neighbours(table, queries, 5).collect()
    assert {r.query_id for r in got} == {1, 3, 1003}
    for query in (1, 3, 1003):
        mine = [(r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query]
        assert [i for _, i in mine] == [i for _, i in exact(rows, query, dict(rows)[query], 5)]


def test_few_or_no_vectors(spark):
    three = spark.createDataFrame([(i, [float(i), 1.0]) for i in (1, 2, 3)], "vec_id long, vector array<double>")
    got = neighbour_graph.nearest_neighbours(three, three, 20).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(1, 3, 4), (1, 2, 3), (2, 3, 7), (2, 1, 3), (3, 2, 7), (3, 1, 4)]
    one = three.where("vec_id = 1")
    assert neighbour_graph.nearest_neighbours(one, one, 20).collect() == []
    none = three.where("vec_id = 9")
    assert neighbour_graph.nearest_neighbours(none, three, 20).collect() == []


def test_rows_brought_together_grow_with_the_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "NEIGHBOURHOOD", 64)
    monkeypatch.setattr(neighbour_graph, "QUERY_BLOCK", 16)
    frame, made = type(spark.range(1)), []
    join, map_in_arrow = frame.join, frame.mapInArrow

    def counted_join(self, *args, **kwargs):
        joined = join(self, *args, **kwargs)
        made.append(joined.count())
        return joined

    def counted_map(self, *args, **kwargs):
        made.append(self.count())
        return map_in_arrow(self, *args, **kwargs)

    monkeypatch.setattr(frame, "join", counted_join)
    monkeypatch.setattr(frame, "mapInArrow", counted_map)
    totals = []
    for n in (400, 1600):
        values = np.random.default_rng(5).standard_normal((n, 16))
        table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(values)], "vec_id long, vector array<double>")
        neighbour_graph.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 5)
        totals.append(sum(made))
        made.clear()
    assert totals[1] <= 4.4 * totals[0]


def test_graph_of_several_neighbourhoods_links_near_vectors():
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((20, 12))[rng.integers(0, 20, 2000)] + rng.standard_normal((2000, 12)) * 0.5
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    links = neighbour_graph.descended(vectors, 7, 256, 100)
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    nearest = np.argsort(-products, axis=1)[:, :10]
    assert np.mean([np.isin(near, to).mean() for near, to in zip(nearest, links)]) >= 0.95
    found, scores = neighbour_graph.searched(vectors, links, vectors[:100], 40)
    assert (np.diff(scores, axis=1) <= 0).all() and (found[:, 0] == np.arange(100)).all()
    assert np.mean([np.isin(near, to).mean() for near, to in zip(nearest[:100], found)]) >= 0.95
