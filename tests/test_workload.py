"""The whole workload against a brute-force pattern evaluator written in plain Python."""

from __future__ import annotations

import collections

from compare import bag
from rdfloom.plans import loading, patterns, workload


def _evaluate(triples, pats, select):
    by_p = collections.defaultdict(list)
    for t in triples:
        by_p[t[1]].append(t)
    tset = set(triples)

    def candidates(pat, sol):
        s, p, o = (sol.get(x, x) if x.startswith("?") else x for x in pat)
        if not p.startswith("?"):
            pool = by_p.get(p, [])
        else:
            pool = triples
        for t in pool:
            if all(q.startswith("?") or q == v for q, v in zip((s, p, o), t)):
                yield t

    sols = [{}]
    remaining = list(dict.fromkeys(pats))
    while remaining:
        bound = set().union(*sols) if sols else set()
        remaining.sort(key=lambda pat: (-sum(1 for x in pat if not x.startswith("?") or x in bound)))
        pat = remaining.pop(0)
        nxt = []
        for sol in sols:
            if all(not x.startswith("?") for x in pat):
                if pat in tset:
                    nxt.append(sol)
                continue
            for t in candidates(pat, sol):
                new = dict(sol)
                ok = True
                for q, v in zip(pat, t):
                    if q.startswith("?"):
                        if new.setdefault(q, v) != v:
                            ok = False
                if ok:
                    nxt.append(new)
        sols = nxt
    if select is not None:
        return [{v: s[v] for v in select if v in s} for s in sols]
    return sols


def test_workload_matches_brute_force(spark, sf_small):
    triples = [tuple(r) for r in loading.load_instance_triples(spark, sf_small).collect()]
    expected = []
    for q in patterns.workload(spark, sf_small):
        for sol in _evaluate(triples, list(q.patterns), q.select):
            expected.append((q.query_id, sol))
    got = [tuple(r) for r in workload.match_workload(spark, sf_small).collect()]
    assert bag(got) == bag(expected)
    counts = {r.query_id: r.n_solutions for r in workload.count_matches(spark, sf_small).collect()}
    per_query = collections.Counter(q for q, _ in expected)
    assert counts == {q.query_id: per_query.get(q.query_id, 0) for q in patterns.workload(spark, sf_small)}
