"""Line rules of the N-Triples parser on hand-written lines."""

from __future__ import annotations

from rdfloom.plans import inputs
from rdfloom.sources.ntriples import parse_lines

# Made-up lines for the test, covering the tolerated dirt and the rejects.
LINES = [
    ("# a comment", "skipped", None),
    ("   \t ", "skipped", None),
    ("", "skipped", None),
    ("<http://a/s> <http://a/p> <http://a/o> .", "valid", ("<http://a/s>", "<http://a/p>", "<http://a/o>")),
    ("<http://a/s>\t\t<http://a/p>  <http://a/o>.\r", "valid", ("<http://a/s>", "<http://a/p>", "<http://a/o>")),
    ("  <http://a/s> <http://a/p> <http://a/o>", "valid", ("<http://a/s>", "<http://a/p>", "<http://a/o>")),
    ('<http://a/s> <http://a/p> "5\\" disk" .', "valid", ("<http://a/s>", "<http://a/p>", '"5\\" disk"')),
    ('<http://a/s> <http://a/p> "chat"@fr .', "valid", ("<http://a/s>", "<http://a/p>", '"chat"@fr')),
    ('<http://a/s> <http://a/p> "1"^^<http://www.w3.org/2001/XMLSchema#int>.', "valid",
     ("<http://a/s>", "<http://a/p>", '"1"^^<http://www.w3.org/2001/XMLSchema#int>')),
    ("_:b1 <http://a/p> _:b2 .", "valid", ("_:b1", "<http://a/p>", "_:b2")),
    ("http://a/s http://a/p http://a/o.", "valid", ("<http://a/s>", "<http://a/p>", "<http://a/o>")),
    ('<http://a/s> <http://a/p> "it\'s #1? yes" .', "valid", ("<http://a/s>", "<http://a/p>", '"it\'s #1? yes"')),
    ("<http://a/s> <http://a/p> .", "rejected", None),
    ('<http://a/s> <http://a/p> "a" <http://a/x> .', "rejected", None),
    ('<http://a/s> <http://a/p> "unterminated .', "rejected", None),
    ('"lit" <http://a/p> "b" .', "rejected", None),
    ("ERROR record 5 truncated", "rejected", None),
    ("<http://a/s> <http://a/p> <http://a/o> . extra", "rejected", None),
    ("<http://a/s> <http://a/p> <http://a/o> . .", "rejected", None),
    ("<http://a/s> _:p <http://a/o> .", "rejected", None),
]


def test_line_rules(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(LINES)], "n int, line string")
    got = {r["n"]: r for r in parse_lines(df).collect()}
    for i, (text, status, terms) in enumerate(LINES):
        row = got[i]
        assert row["status"] == status, text
        if terms is not None:
            assert (row["s"], row["p"], row["o"]) == terms, text
        else:
            assert row["s"] is None


def test_long_literal_does_not_overflow(spark):
    body = "word \\\"quoted\\\" " * 6000
    line = f'<http://a/s> <http://a/p> "{body}"@en .'
    df = spark.createDataFrame([(line,)], "line string")
    row = parse_lines(df).first()
    assert row["status"] == "valid"
    assert row["o"].startswith('"word') and row["o"].endswith('"@en')


def _python_rule():
    import re

    ni = r'[^ \t\n\x0b\f\r<>"]'
    iri = rf"<{ni}*>"
    bnode = r"_:[A-Za-z0-9_\-]+"
    lit = rf'"(?:[^"\\]|\\[\s\S])*"(?:@[A-Za-z0-9\-]+|\^\^{iri})?'
    return re.compile(
        rf"({iri}|http{ni}*|{bnode})[ \t]+({iri}|http{ni}*)[ \t]+({iri}|{bnode}|{lit}|http{ni}*?)(?:[ \t]*\.)?"
    )


def _python_parse(line, rule):
    c = line[:-1] if line.endswith("\r") else line
    c = c.strip(" \t")
    if c == "" or c.startswith("#"):
        return ("skipped", None)
    m = rule.fullmatch(c)
    if not m:
        return ("rejected", None)
    return ("valid", tuple(("<" + x + ">") if x.startswith("http") else x for x in m.groups()))


def test_random_lines_agree_with_a_plain_regex(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    chars = st.sampled_from(list("ab#?'\"\\ .\t<>:_-@^é漢") + ["\\n", '\\"'])
    text = st.lists(chars, max_size=12).map("".join)
    iri = text.map(lambda t: "<http://x/" + t.replace(" ", "").replace("\t", "") + ">")
    term = st.one_of(
        iri,
        text.map(lambda t: "http://x/" + t),
        text.map(lambda t: "_:" + t),
        text.map(lambda t: '"' + t + '"'),
        st.tuples(text, st.sampled_from(["@en", "@EN-gb", "^^<http://t>", "", "@"])).map(lambda x: '"' + x[0] + '"' + x[1]),
        text,
    )
    sep = st.sampled_from([" ", "  ", "\t", " \t ", ""])
    end = st.sampled_from(["", " .", ".", " . ", " .\r", "\r", " . x", ".."])
    line = st.tuples(st.sampled_from(["", " ", "#", "\t"]), term, sep, term, sep, term, end).map(lambda x: "".join(x))
    samples: list[str] = []

    @settings(max_examples=400, suppress_health_check=list(HealthCheck), deadline=None, derandomize=True)
    @given(line)
    def collect(s):
        samples.append(s)

    collect()
    rule = _python_rule()
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "n int, line string")
    got = {r["n"]: r for r in parse_lines(df).collect()}
    n_valid = 0
    for i, s in enumerate(samples):
        status, terms = _python_parse(s, rule)
        row = got[i]
        assert row["status"] == status, repr(s)
        if terms is not None:
            n_valid += 1
            assert (row["s"], row["p"], row["o"]) == terms, repr(s)
    assert n_valid > 20


def test_a_large_load_gets_more_ranges(spark, monkeypatch):
    monkeypatch.setattr(inputs, "LINES_PER_TASK", 100)
    lines = spark.range(3000).selectExpr(
        "'f' AS file", "id AS line_no", "timestamp'2024-01-01' AS ingested_at", "concat('<s', id % 2000, '> <p> <o> .') AS line")
    out = inputs.load_outputs(parse_lines(lines), 3000)
    assert out.count() == 2000 and out.rdd.getNumPartitions() == 30
