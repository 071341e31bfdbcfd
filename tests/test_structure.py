"""Graph structure against textbook algorithms on small random graphs, with hubs, loops and repeated edges."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.operators import structure
from skein.operators.graph import SearchEdges


def random_graph(seed, n, m):
    rng = random.Random(seed)
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    edges += [(0, rng.randrange(n)) for _ in range(m // 3)] + edges[:5] + [(3, 3)]
    edges += [(100 + i, 101 + i) for i in range(6)] + [(200, 201), (201, 202), (202, 200), (202, 203)]  # a chain, and a ring with a tail
    return edges, sorted({v for e in edges for v in e} | {300})


@pytest.fixture(scope="module", params=[(2, 30, 45), (3, 25, 150)])
def graph(spark, request):
    edges, ids = random_graph(*request.param)
    return spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(edges, "src long, dst long"), edges, ids


def neighbours(edges):
    found = defaultdict(set)
    for a, b in edges:
        if a != b:
            found[a].add(b)
            found[b].add(a)
    return found


def test_vertex_rank(spark, scratch):
    pairs, ids = random_graph(3, 25, 150)
    vertices, edges = spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(pairs, "src long, dst long")
    place, n = {v: i for i, v in enumerate(ids)}, len(ids)
    move = np.zeros((n, n))
    for a, b in set(pairs):
        move[place[b], place[a]] = 1
    leaving = move.sum(axis=0)
    move = np.where(leaving > 0, move / np.maximum(leaving, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    found = {r.id: r["rank"] for r in structure.vertex_rank(vertices, edges, scratch, tolerance=1e-4).collect()}
    assert found == pytest.approx(dict(zip(ids, exact)), rel=1e-3)
    assert sum(found.values()) == pytest.approx(1)


def test_triangles(graph, scratch):
    vertices, edges, pairs, ids = graph
    near = neighbours(pairs)
    expected = {v: (len(near[v]), sum(b in near[a] for a, b in combinations(near[v], 2))) for v in ids}
    assert {r.id: (r.links, r.triangles) for r in structure.triangle_counts(vertices, edges, scratch).collect()} == expected


def test_cores(graph, scratch):
    vertices, edges, pairs, ids = graph
    expected, k = dict.fromkeys(ids, 0), 1
    left = neighbours(pairs)
    while left:
        while loose := [v for v in left if len(left[v]) < k]:
            for v in loose:
                for other in left.pop(v):
                    if other in left:
                        left[other].discard(v)
        expected.update(dict.fromkeys(left, k))
        k += 1
    assert {r.id: r.core for r in structure.vertex_cores(vertices, edges, scratch).collect()} == expected


def test_cores_follow_changes_only(spark, scratch, monkeypatch):
    asked, expand = [], SearchEdges.expand
    monkeypatch.setattr(SearchEdges, "expand", lambda self, frontier: asked.append(frontier.count()) or expand(self, frontier))
    # Along a path only the two vertices next to those that fell before can fall in a step.
    path = spark.range(21).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    cores = structure.vertex_cores(spark.range(22), path, scratch).collect()
    assert [r.core for r in cores] == [1] * 22
    assert asked[0] == 22 and max(asked[1:]) == 2


@pytest.mark.parametrize("max_group_rows", [1 << 20, 2])
def test_strong_components(graph, scratch, max_group_rows):
    vertices, edges, pairs, ids = graph
    reach = {v: {v} for v in ids}
    changed = True
    while changed:
        changed = False
        for a, b in set(pairs):
            if not reach[b] <= reach[a]:
                reach[a] |= reach[b]
                changed = True
    groups = {v: [w for w in ids if w in reach[v] and v in reach[w]] for v in ids}
    found = {r.id: (r.component, r["size"]) for r in structure.strong_components(vertices, edges, scratch, max_group_rows).collect()}
    assert found == {v: (min(g), len(g)) for v, g in groups.items()}


def test_empty_graph(spark, scratch):
    vertices, edges = spark.createDataFrame([], "id long"), spark.createDataFrame([], "src long, dst long")
    for operator in (structure.vertex_rank, structure.triangle_counts, structure.vertex_cores, structure.strong_components):
        assert operator(vertices, edges, f"{scratch}/{operator.__name__}").count() == 0


def test_ranks_do_not_pass_through_the_driver(spark, scratch, monkeypatch):
    plans, written = [], structure._written

    def noted(df, *args, **facts):
        if "before" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, *args, **facts)

    monkeypatch.setattr(structure, "_written", noted)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long")
    structure.vertex_rank(spark.range(1, 5), edges, scratch, tolerance=0.1)
    assert plans and not [p for p in plans if "Broadcast" in p]
