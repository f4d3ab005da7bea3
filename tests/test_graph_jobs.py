"""Graph jobs over the small dataset, checked against brute-force Python versions."""

from __future__ import annotations

import collections
import heapq

import pytest

from rdfloom.functions.terms import RDF_TYPE
from rdfloom.plans import centrality, graphs, loading, partitioning
from test_centrality import brandes

FACULTY = "<http://kb.campus.example/ont#Faculty>"
PART_OF = "<http://kb.campus.example/ont#partOf>"
HUB = "<http://kb.campus.example/id/inst0>"


@pytest.fixture(scope="module")
def triples(spark, sf_small):
    return [tuple(r) for r in loading.load_instance_triples(spark, sf_small).collect()]


def _links(triples):
    return [(s, o) for s, p, o in triples if p != RDF_TYPE and not o.startswith('"')]


def _sources(triples):
    data = set(triples)
    return sorted({s for s, p, o in triples if p == RDF_TYPE and o == FACULTY and (s, PART_OF, HUB) in data})


def test_bfs_from_sources(spark, sf_small, triples):
    adj = collections.defaultdict(list)
    for u, v in _links(triples):
        if u != v:
            adj[u].append(v)
            adj[v].append(u)
    got = {(r.source, r.node): r for r in centrality.bfs_from_sources(spark, sf_small).collect()}
    expected = 0
    for src in _sources(triples):
        dist, paths = {src: 0}, {src: 1.0}
        frontier = [src]
        while frontier:
            nxt = []
            for u in frontier:
                for w in adj[u]:
                    if w not in dist:
                        dist[w] = dist[u] + 1
                        paths[w] = 0.0
                        nxt.append(w)
                    if dist[w] == dist[u] + 1:
                        paths[w] += paths[u]
            frontier = nxt
        for node, d in dist.items():
            row = got[(src, node)]
            preds = sorted({u for u in adj[node] if dist.get(u) == d - 1})
            assert row.hops == d and row.n_paths == pytest.approx(paths[node], rel=1e-9)
            assert row.preds == preds
            expected += 1
    assert expected == len(got)


def test_instance_betweenness_from_sources(spark, sf_small, triples):
    links = _links(triples)
    vertices = sorted({x for e in links for x in e})
    want = brandes(links, vertices, _sources(triples))
    got = {r.term: r.betweenness for r in centrality.instance_betweenness_from_sources(spark, sf_small).collect()}
    assert set(got) == set(vertices)
    for v in vertices:
        assert got[v] == pytest.approx(want[v], rel=1e-9, abs=1e-15)


def test_schema_betweenness(spark, sf_small):
    schema = [tuple(r) for r in loading.load_schema_triples(spark, sf_small).collect()]
    vertices = sorted({x for s, _, o in schema for x in (s, o)})
    want = brandes([(s, o) for s, _, o in schema], vertices)
    got = {r.term: r.betweenness for r in centrality.schema_betweenness(spark, sf_small).collect()}
    assert set(got) == set(vertices)
    for v in vertices:
        assert got[v] == pytest.approx(want[v], rel=1e-9, abs=1e-15)


def test_shortest_paths_are_least_weight(spark, sf_small):
    edges = [tuple(r) for r in partitioning.weight_edges(spark, sf_small).collect()]
    out = collections.defaultdict(list)
    for src, p, dst, w in edges:
        out[src].append((dst, w))
    rows = partitioning.shortest_paths(spark, sf_small).collect()
    by_centroid = collections.defaultdict(dict)
    for r in rows:
        by_centroid[r.centroid][r.node] = r
    for c, nodes in by_centroid.items():
        best = {c: 0.0}
        heap = [(0.0, c)]
        while heap:
            d, u = heapq.heappop(heap)
            if d > best.get(u, float("inf")):
                continue
            for v, w in out[u]:
                if d + w < best.get(v, float("inf")):
                    best[v] = d + w
                    heapq.heappush(heap, (d + w, v))
        assert set(nodes) == set(best)
        for node, r in nodes.items():
            assert r.dist == pytest.approx(best[node], rel=1e-9, abs=1e-12)
            assert r.hops == len(r.path)
            if r.path:
                assert r.path[0].src == c and r.path[-1].dst == node
                total = sum(w for e in r.path for (d2, w) in out[e.src] if d2 == e.dst)
                assert total >= r.dist - 1e-9


def test_approximate_statistics_within_bounds(spark, sf_small):
    exact = {r.p: r for r in graphs.predicate_statistics(spark, sf_small).collect()}
    approx = {r.p: r for r in graphs.approx_predicate_statistics(spark, sf_small).collect()}
    assert set(exact) == set(approx)
    for p, e in exact.items():
        a = approx[p]
        assert a.n_triples == e.n_triples
        for col in ("n_subjects", "n_objects"):
            want, got = getattr(e, col), getattr(a, col)
            assert got == want if want <= 100 else abs(got - want) <= 0.05 * want
    exact_cp = {(r.s_class, r.p, r.o_class): r for r in graphs.class_pair_cardinality(spark, sf_small).collect()}
    approx_cp = {(r.s_class, r.p, r.o_class): r for r in graphs.approx_class_pair_cardinality(spark, sf_small).collect()}
    assert set(exact_cp) == set(approx_cp)
    for k, e in exact_cp.items():
        a = approx_cp[k]
        assert a.n_links == e.n_links
        assert a.n_objects == e.n_objects if e.n_objects <= 100 else abs(a.n_objects - e.n_objects) <= 0.05 * e.n_objects


def test_term_dictionary_is_dense_and_ordered(spark, sf_small):
    rows = sorted((r.id, r.term) for r in graphs.term_dictionary(spark, sf_small).collect())
    assert [i for i, _ in rows] == list(range(len(rows)))
    terms = [t for _, t in rows]
    assert terms == sorted(terms, key=lambda t: t.encode("utf-8"))


def test_importance_and_dependence_formulas(spark, sf_small):
    bc = {r.term: r.betweenness for r in centrality.schema_betweenness(spark, sf_small).collect()}
    freq = {r["class"]: r.n_entities for r in graphs.class_frequency(spark, sf_small).collect()}

    def minmax(values):
        lo, hi = min(values.values()), max(values.values())
        return {k: (0.0 if hi == lo else (v - lo) / (hi - lo)) for k, v in values.items()}

    f = {v: freq.get(v, 0) for v in bc}
    want = {v: minmax(bc)[v] + minmax(f)[v] for v in bc}
    imp = {r["class"]: r.importance for r in partitioning.class_importance(spark, sf_small).collect()}
    assert set(imp) == set(want)
    for v in want:
        assert imp[v] == pytest.approx(want[v], rel=1e-9, abs=1e-12)

    paths = partitioning.shortest_paths(spark, sf_small).collect()
    centroids = {r["class"] for r in partitioning.top_classes(spark, sf_small).collect()}
    x = {(r.centroid, r.node): imp[r.centroid] - r.dist for r in paths}
    m = minmax(x)
    dep = {(r.centroid, r["class"]): r.dependence for r in partitioning.dependence(spark, sf_small).collect()}
    expected = {k: m[k] / (r.hops ** 2) for r in paths for k in [(r.centroid, r.node)] if r.node not in centroids}
    assert set(dep) == set(expected)
    for k in expected:
        assert dep[k] == pytest.approx(expected[k], rel=1e-9, abs=1e-12)
    ranks = partitioning.rank_dependents(spark, sf_small).collect()
    for c in centroids:
        mine = sorted((r for r in ranks if r.centroid == c), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, len(mine) + 1))
        assert [(-r.dependence, r["class"]) for r in mine] == sorted((-r.dependence, r["class"]) for r in mine)


def test_routing_plan_by_hand(spark, sf_small):
    from rdfloom.plans import layout, patterns

    sizes = {r.cluster: r.n_triples for r in layout.cluster_sizes(spark, sf_small).collect()}
    ents = {r.term: r.cluster for r in layout.locate_entities(spark, sf_small).collect()}
    classes = {r["class"]: r.cluster for r in layout.locate_classes(spark, sf_small).collect()}
    plan = {(r.query_id, r.pattern_no): r for r in layout.translate_queries(spark, sf_small).collect()}
    rows = patterns.expand_prefixes(spark, sf_small).collect()
    by_query: dict = {}
    for r in rows:
        by_query.setdefault(r.query_id, []).append(r)
    for qid, pats in by_query.items():
        typed = [(r.s, r.o) for r in pats if r.p == RDF_TYPE and r.s.startswith("?") and not r.o.startswith("?")]
        for r in pats:
            cands = set()
            for t in (r.s, r.o):
                if not t.startswith("?") and not t.startswith('"') and t in ents:
                    cands.add(ents[t])
            for var, cls in typed:
                if var in (r.s, r.o) and cls in classes:
                    cands.add(classes[cls])
            want = min(cands, key=lambda c: (sizes.get(c, 0), c)) if cands else None
            got = plan[(qid, r.pattern_no)]
            assert got.cluster == want, (qid, r.pattern_no)
            assert got.p == (None if r.p.startswith("?") else r.p)


def test_closeness_weights_and_centroids_by_hand(spark, sf_small):
    schema = [tuple(r) for r in loading.load_schema_triples(spark, sf_small).collect()]
    n = len({x for s, _, o in schema for x in (s, o)})
    card = {(r.s_class, r.p, r.o_class): r.n_objects / r.n_links
            for r in graphs.class_pair_cardinality(spark, sf_small).collect()}

    def closeness(s, p, o):
        return (1 + n) / n + card.get((s, p, o), card.get((o, p, s), 0.0))

    got = {(r.src, r.p, r.dst): r.closeness for r in partitioning.cardinality_closeness(spark, sf_small).collect()}
    assert set(got) == set(schema)
    for k, v in got.items():
        assert v == pytest.approx(closeness(*k), rel=1e-9)
    imp = {r["class"]: r.importance for r in partitioning.class_importance(spark, sf_small).collect()}
    weights = sorted((r.src, r.p, r.dst, round(r.weight, 9)) for r in partitioning.weight_edges(spark, sf_small).collect())
    want = sorted(
        (a, p, b, round(imp[b] / closeness(a, p, b), 9))
        for s, p, o in schema for a, b in ((s, o), (o, s))
    )
    assert weights == want
    top = partitioning.top_classes(spark, sf_small).collect()
    cands = sorted(((-v, c) for c, v in imp.items() if "http" in c))[: partitioning.K]
    assert [(r.rank, r["class"]) for r in top] == [(i + 1, c) for i, (_, c) in enumerate(cands)]
