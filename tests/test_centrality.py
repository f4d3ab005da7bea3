"""Betweenness and BFS against small known graphs and a brute-force Brandes."""

from __future__ import annotations

import collections
import random
from fractions import Fraction

import pytest

from rdfloom.operators.centrality import betweenness, bfs, bfs_levels, dealt, each, numbered, spread

SMALL = {
    "path": ([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")],
             {"a": 0, "b": Fraction(1, 2), "c": Fraction(2, 3), "d": Fraction(1, 2), "e": 0}),
    "star": ([("h", "a"), ("h", "b"), ("h", "c"), ("h", "d")], {"h": 1, "a": 0, "b": 0, "c": 0, "d": 0}),
    "cycle": ([("a", "b"), ("b", "c"), ("c", "d"), ("d", "a")], {v: Fraction(1, 6) for v in "abcd"}),
    "parallel": ([("a", "b"), ("a", "b"), ("b", "c"), ("c", "d"), ("d", "a")],
                 {"a": Fraction(2, 9), "b": Fraction(2, 9), "c": Fraction(1, 9), "d": Fraction(1, 9)}),
    "two_components": ([("a", "b"), ("b", "c"), ("d", "e")], {"a": 0, "b": Fraction(1, 6), "c": 0, "d": 0, "e": 0}),
    "one_edge": ([("a", "b")], {"a": 0, "b": 0}),
}


def brandes(edges, vertices, sources=None):
    adj = collections.defaultdict(list)
    for u, v in edges:
        if u != v:
            adj[u].append(v)
            adj[v].append(u)
    n = len(vertices)
    bc = dict.fromkeys(vertices, 0.0)
    for s in (sources if sources is not None else vertices):
        order, preds = [], collections.defaultdict(list)
        sigma = collections.defaultdict(float)
        dist = {s: 0}
        sigma[s] = 1.0
        queue = collections.deque([s])
        while queue:
            v = queue.popleft()
            order.append(v)
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    queue.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        delta = collections.defaultdict(float)
        for w in reversed(order):
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                bc[w] += delta[w]
    norm = (n - 1) * (n - 2)
    return {v: (b / norm if n > 2 else 0.0) for v, b in bc.items()}


def _frames(spark, edges, vertices):
    e = spark.createDataFrame([(u, "p", v) for u, v in edges], "src string, p string, dst string")
    vx = spark.createDataFrame([(v,) for v in vertices], "term string")
    return e, vx


@pytest.mark.parametrize("name", sorted(SMALL))
def test_small_graphs(spark, name):
    edges, expected = SMALL[name]
    e, vx = _frames(spark, edges, sorted(expected))
    got = {r.term: r.betweenness for r in betweenness(e, vx).collect()}
    assert set(got) == set(expected)
    for v, want in expected.items():
        assert got[v] == pytest.approx(float(want), rel=1e-9, abs=1e-12), v


def test_random_graph_against_brandes(spark):
    rnd = random.Random(11)
    vertices = [f"v{i}" for i in range(14)] + ["isolated"]
    edges = [(rnd.choice(vertices[:14]), rnd.choice(vertices[:14])) for _ in range(26)]
    e, vx = _frames(spark, edges, vertices)
    got = {r.term: r.betweenness for r in betweenness(e, vx).collect()}
    want = brandes(edges, vertices)
    for v in vertices:
        assert got[v] == pytest.approx(want[v], rel=1e-9, abs=1e-12)
    sources = ["v0", "v3"]
    src = spark.createDataFrame([(s,) for s in sources], "source string")
    got_s = {r.term: r.betweenness for r in betweenness(e, vx, src).collect()}
    want_s = brandes(edges, vertices, sources)
    for v in vertices:
        assert got_s[v] == pytest.approx(want_s[v], rel=1e-9, abs=1e-12)


def test_bfs_counts_parallel_edges(spark):
    edges = [("a", "b"), ("a", "b"), ("b", "c"), ("a", "d"), ("d", "c"), ("c", "c")]
    e, _ = _frames(spark, edges, [])
    src = spark.createDataFrame([("a",)], "source string")
    rows = {r.node: r for r in bfs(e, src).collect()}
    assert rows["a"].hops == 0 and rows["a"].n_paths == 1.0 and rows["a"].preds == []
    assert rows["b"].hops == 1 and rows["b"].n_paths == 2.0
    assert rows["c"].hops == 2 and rows["c"].n_paths == 3.0 and rows["c"].preds == ["b", "d"]


def test_sources_share_the_rows_of_a_node(spark):
    rnd = random.Random(5)
    vertices = [f"v{i:02}" for i in range(20)]
    edges = [*zip(vertices, vertices[1:]), *((rnd.choice(vertices), rnd.choice(vertices)) for _ in range(8))]
    e, vx = _frames(spark, edges, vertices)
    _, adj, starts = numbered(e, vx.withColumnRenamed("term", "source"), "src", "dst")
    assert all(level.count() <= 2 * len(vertices) for level in bfs_levels(adj, starts))
    got = {r.term: r.betweenness for r in betweenness(e, vx).collect()}
    assert got == pytest.approx(brandes(edges, vertices), rel=1e-9, abs=1e-12)


def test_bfs_from_more_sources_than_share_a_row(spark):
    leaves = [f"l{i:02}" for i in range(18)]
    e, _ = _frames(spark, [("h", leaf) for leaf in leaves], [])
    rows = {(r.source, r.node): (r.hops, r.n_paths, r.preds)
            for r in bfs(e, spark.createDataFrame([(leaf,) for leaf in leaves], "source string")).collect()}
    want = {(a, b): (2, 1.0, ["h"]) if a != b else (0, 1.0, []) for a in leaves for b in leaves}
    assert rows == want | {(a, "h"): (1, 1.0, [a]) for a in leaves}


def test_levels_do_not_move_the_edges(spark, capsys):
    e, vx = _frames(spark, [("a", "b"), ("b", "c"), ("c", "d")], ["a"])
    _, adj, starts = numbered(e, vx.withColumnRenamed("term", "source"), "src", "dst")
    level = starts.selectExpr("block", "node", *each("1D AS n{i}"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with dealt(adj) as (near, shares):
            spread(level, near, shares).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "ENSURE_REQUIREMENTS" not in plan
