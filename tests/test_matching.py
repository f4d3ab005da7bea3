"""Pattern matching semantics on small hand-built triple tables."""

from __future__ import annotations

import itertools
import random

from rdfloom.functions.terms import RDF_TYPE
from rdfloom.operators.matching import join_order, join_solutions, match, solutions

A, B, C = "<http://x/a>", "<http://x/b>", "<http://x/c>"
P, Q = "<http://x/p>", "<http://x/q>"
K = "<http://x/K>"


def _triples(spark, rows):
    return spark.createDataFrame(sorted(set(rows)), "s string, p string, o string")


def test_self_loop_single_column(spark):
    t = _triples(spark, [(A, P, A), (A, P, B), (B, P, B)])
    df = solutions(t, [("?x", P, "?x")], ["x"])
    assert sorted(r.x for r in df.collect()) == [A, B]


def test_ground_pattern_is_existence_test(spark):
    t = _triples(spark, [(A, P, B), (C, Q, A)])
    present = solutions(t, [(A, P, B), ("?x", Q, A)], ["x"]).collect()
    absent = solutions(t, [(A, P, C), ("?x", Q, A)], ["x"]).collect()
    assert [r.x for r in present] == [C]
    assert absent == []
    only_ground, variables = match(t, [(A, P, B)])
    assert variables == [] and only_ground.count() == 1


def test_variables_are_case_sensitive(spark):
    t = _triples(spark, [(A, P, B), (B, P, C)])
    df = solutions(t, [("?x", P, "?X"), ("?X", P, C)], ["lower", "upper"])
    assert [(r.lower, r.upper) for r in df.collect()] == [(A, B)]


def test_quoted_constant_and_variable_predicate(spark):
    # A made-up title with quotes, an apostrophe, '?' and '#'.
    title = "\"Why 'Sparse' Graphs? #1\""
    t = _triples(spark, [(A, P, title), (A, Q, B), (C, P, '"other"')])
    df = solutions(t, [("?x", P, title), ("?x", "?p", B)], ["x", "p"])
    assert [(r.x, r.p) for r in df.collect()] == [(A, Q)]


def test_cross_product_and_projection_bag(spark):
    t = _triples(spark, [(A, RDF_TYPE, K), (B, RDF_TYPE, K), (C, P, A), (C, P, B)])
    df = solutions(t, [("?x", RDF_TYPE, K), ("?y", P, "?z")], ["x", "y", "z"])
    assert df.count() == 4
    cut = solutions(t, [("?c", P, "?o")], ["c"], select=["?c"])
    assert [r.c for r in cut.collect()] == [C, C]


def test_repeated_pattern_matches_once(spark):
    t = _triples(spark, [(A, RDF_TYPE, K), (B, RDF_TYPE, K)])
    df = solutions(t, [("?x", RDF_TYPE, K), ("?x", RDF_TYPE, K)], ["x"])
    assert sorted(r.x for r in df.collect()) == [A, B]


def test_join_solutions_natural_and_cross(spark):
    left = spark.createDataFrame([(A, B)], "x string, m string")
    right = spark.createDataFrame([(C, B), (A, B)], "t string, m string")
    assert join_solutions(left, right).count() == 2
    other = spark.createDataFrame([(C,)], "z string")
    assert join_solutions(left, other).count() == 1


def test_join_order_avoids_cross_products():
    pats = [("?x", RDF_TYPE, K), ("?y", RDF_TYPE, K), ("?x", P, "?y"), ("?y", Q, A)]
    order = join_order(pats)
    assert order[0] == 3
    bound: set = set()
    for i in order:
        vs = {t for t in pats[i] if t.startswith("?")}
        assert not bound or vs & bound
        bound |= vs


def test_pattern_order_does_not_change_answers(spark):
    rnd = random.Random(3)
    nodes = [f"<http://x/n{i}>" for i in range(12)]
    rows = [(rnd.choice(nodes), rnd.choice([P, Q]), rnd.choice(nodes)) for _ in range(60)]
    rows += [(n, RDF_TYPE, K) for n in nodes[:6]]
    t = _triples(spark, rows)
    pats = [("?x", RDF_TYPE, K), ("?x", P, "?y"), ("?y", Q, "?z"), ("?z", P, "?x")]

    def answers(ps):
        df, variables = match(t, ps)
        picked = df.select(*[f"v{variables.index(v)}" for v in ("?x", "?y", "?z")])
        return sorted(tuple(r) for r in picked.collect())

    expected = answers(pats)
    data = set(rows)
    brute = sorted(
        (x, y, z) for x, y, z in itertools.product(nodes, repeat=3)
        if (x, RDF_TYPE, K) in data and (x, P, y) in data and (y, Q, z) in data and (z, P, x) in data
    )
    assert expected == brute
    for perm in list(itertools.permutations(pats))[:6]:
        assert answers(list(perm)) == expected


def test_prefix_expansion_rules(spark):
    from rdfloom.plans.patterns import expand_prefixed_terms

    prefixes = spark.createDataFrame(
        [("ex", "http://x/"), (" ex ", "http://x/"), ("amb", "http://a/"), ("amb", "http://b/"), ("Up", "http://u/")],
        "prefix string, namespace string",
    )
    terms = spark.createDataFrame(
        [(1, "ex:a", "amb:b", "zz:c"), (2, "<ex:a>", '"ex:a"', "?ex:a"), (3, "_:ex", "up:x", "Up:x")],
        "n int, s string, p string, o string",
    )
    got = {r.n: (r.s, r.p, r.o) for r in expand_prefixed_terms(terms, prefixes).collect()}
    assert got[1] == ("<http://x/a>", "amb:b", "zz:c")
    assert got[2] == ("<ex:a>", '"ex:a"', "?ex:a")
    assert got[3] == ("_:ex", "up:x", "<http://u/x>")
