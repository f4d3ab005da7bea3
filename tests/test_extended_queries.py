"""Paths, optional and excluded groups, and dates by value, against plain Python."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from rdfloom.functions.dates import has_date_type, literal_date
from rdfloom.operators.groups import Group, excluded, group_solutions, optional, required
from rdfloom.operators.matching import variables_of
from rdfloom.operators.paths import Chain, Choice, Step, match_path, step
from rdfloom.plans.extended_queries import match_date_range


def _graph(spark, nodes, links, predicates, seed):
    r = random.Random(seed)
    triples = {(f"<{r.randrange(nodes)}>", r.choice(predicates), f"<{r.randrange(nodes)}>") for _ in range(links)}
    return triples, spark.createDataFrame(sorted(triples), "s string, p string, o string").cache()


def _pairs(triples, path):
    """All pairs that a path connects, by set algebra."""
    if isinstance(path, Step):
        return {(o, s) if path.backwards else (s, o) for s, p, o in triples if p == path.predicate}
    if isinstance(path, Choice):
        return _pairs(triples, path.first) | _pairs(triples, path.second)
    if isinstance(path, Chain):
        second = _pairs(triples, path.second)
        return {(a, d) for a, b in _pairs(triples, path.first) for c, d in second if b == c}
    once = found = _pairs(triples, path.path)
    while more := {(a, d) for a, b in found for c, d in once if b == c} - found:
        found = found | more
    return found | {(x, x) for s, _, o in triples for x in (s, o)} if path.or_none else found


a, b = step("<a>"), step("<b>")


@pytest.mark.parametrize("path", [
    a, ~a, a / b, a | ~b, a.repeated(), a.maybe_repeated(), (a / ~b).repeated(), a.maybe_repeated() / b,
    (a.repeated() | b).repeated() / a, ~(a / b.maybe_repeated()),
], ids=range(10))
def test_paths(spark, path):
    triples, graph = _graph(spark, 14, 22, ["<a>", "<b>", "<c>"], 3)
    expected = _pairs(triples, path)
    for start, end in ((None, None), ("<1>", None), (None, "<1>"), ("<1>", "<2>")):
        found = [tuple(r) for r in match_path(graph, path, start, end).collect()]
        assert sorted(found) == sorted(x for x in expected if start in (None, x[0]) and end in (None, x[1]))


def test_long_chain_and_unknown_term(spark):
    """More rounds than are kept apart, and a cycle at the end of the chain."""
    rows = [(f"<{i}>", "<a>", f"<{i + 1}>") for i in range(12)] + [("<12>", "<a>", "<10>")]
    graph = spark.createDataFrame(rows, "s string, p string, o string")
    assert {r.end_term for r in match_path(graph, a.repeated(), "<0>").collect()} == {f"<{i}>" for i in range(1, 13)}
    assert [tuple(r) for r in match_path(graph, a.maybe_repeated(), "<none>").collect()] == [("<none>", "<none>")]
    assert match_path(graph, a.repeated(), "<none>").count() == 0


def _extend(triples, solution, members):
    """All solutions that extend one, by trying every triple."""
    found = [solution]
    for m in members:
        following = []
        for x in found:
            if isinstance(m, Group):
                inner = _extend(triples, x, m.members)
                following += ([] if inner else [x]) if m.kind == "excluded" else inner or ([x] if m.kind == "optional" else [])
                continue
            for triple in triples:
                y = dict(x)
                if all(y.setdefault(t, v) == v if t.startswith("?") else t == v for t, v in zip(m, triple)):
                    following.append(y)
        found = following
    return found


def _flat(group):
    return [p for m in group.members for p in (_flat(m) if isinstance(m, Group) else [m])]


GROUPS = {
    "first value wins": required(("?x", "<a>", "?y"), optional(("?x", "<b>", "?z")), optional(("?x", "<c>", "?z"))),
    "nested": required(("?x", "<a>", "?y"), optional(("?y", "<b>", "?z"), optional(("?z", "<c>", "?w")))),
    "nested exclusion": required(("?x", "<a>", "?y"), optional(("?y", "<b>", "?z"), excluded(("?z", "<c>", "?y")))),
    "exclusion with a group": required(("?x", "<a>", "?y"), excluded(("?y", "<b>", "?z"), excluded(("?z", "<c>", "?w")))),
    "required after optional": required(("?x", "<a>", "?y"), optional(("?x", "<b>", "?z")), required(("?z", "<c>", "?w"))),
    "optional at the start": required(optional(("?x", "<b>", "<1>")), optional(("?x", "<c>", "?y")), ("?y", "<a>", "?z")),
    "excluded null": required(("?x", "<a>", "?y"), optional(("?x", "<b>", "?z")), excluded(("?z", "<c>", "?x"))),
    "only null variables shared": required(("?x", "<a>", "<2>"), optional(("?x", "<b>", "?z")), optional(("?x", "<c>", "?w")), optional(("?z", "<a>", "?w"))),
    "fixed triple": required(("?x", "<a>", "?y"), optional(("<none>", "<a>", "<none>"), ("?y", "<b>", "?z"))),
}


@pytest.mark.parametrize("name", GROUPS)
@pytest.mark.parametrize("seed", [1, 2])
def test_groups(spark, name, seed):
    triples, graph = _graph(spark, 9, 26, ["<a>", "<b>", "<c>"], seed)
    variables = variables_of(_flat(GROUPS[name]))
    expected = {tuple(x.get(v) for v in variables) for x in _extend(triples, {}, GROUPS[name].members)}
    found = [tuple(r) for r in group_solutions(graph, GROUPS[name], [f"c{i}" for i in range(len(variables))]).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


XSD = "http://www.w3.org/2001/XMLSchema#"
DATES = [
    ("2017", "gYear", "2017-01-01"), (" 2017Z ", "gYear", "2017-01-01"), ("2017\\n", "gYear", "2017-01-01"), ("\\u0032017", "gYear", "2017-01-01"),
    ("2017-05+14:00", "gYearMonth", "2017-05-01"), ("2017-13", "gYearMonth", None), ("2016-02-29", "date", "2016-02-29"),
    ("2017-02-29", "date", None), ("2017-1-1", "date", None), ("2017-12-31T23:59:59.5-05:00", "dateTime", "2017-12-31"),
    ("2017-12-31T24:00:00", "dateTime", "2018-01-01"), ("2017-12-31T25:00:00", "dateTime", None), ("2017-12-31", "dateTime", None),
    ("corrected 2017", "gYear", None), ("02017", "gYear", None), ("", "gYear", None), ("12345678901", "gYear", None), ("2017", "date", None),
]


def test_literal_dates(spark):
    rows = [(f'"{text}"^^<{XSD}{kind}>', day) for text, kind, day in DATES]
    found = spark.createDataFrame(rows, "o string, day string").select("day", literal_date(F.col("o")).alias("found"), has_date_type(F.col("o")).alias("typed"))
    for r, row in zip(found.collect(), rows, strict=True):
        assert r.typed and r.found == (r.day and datetime.date.fromisoformat(r.day)), row
    others = ['"2017"', '"2017"@en', f'"2017"^^<{XSD}integer>', f'"2017"^^<{XSD}gyear>', "<2017>", "_:b2017"]
    plain = spark.createDataFrame([(x,) for x in others], "o string")
    assert plain.where(has_date_type(F.col("o")) | literal_date(F.col("o")).isNotNull()).count() == 0


def test_date_filter_reaches_the_files(spark, sf_small):
    plan = match_date_range(spark, sf_small)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(starts_on,2015-01-01)" in plan
