"""Text-file source, CSV sink round trip, saved stages and the streaming restarts."""

from __future__ import annotations

import os
import tempfile

import pytest

from rdfloom.plans import centrality, graphs
from rdfloom.sources.ntriples import read_triples
from rdfloom.sources.store import run_stage
from rdfloom.sources.tables import export_csv, header_names
from rdfloom.streaming import ingest
from test_centrality import brandes


def test_read_triples_from_text_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up N-Triples text for the test, with a comment, a duplicate, a
    # bare IRI and a broken line.
    text = "\n".join([
        "# header",
        "<http://a/s> <http://a/p> <http://a/o> .",
        "<http://a/s>\t<http://a/p>\t<http://a/o>.",
        "http://a/s <http://a/q> \"v, \\\"quoted\\\"\"@en .",
        "<http://a/s> <http://a/p> .",
        "",
    ])
    with open(os.path.join(folder, "part.nt"), "w", encoding="utf-8") as fh:
        fh.write(text)
    triples, rejected = read_triples(spark, folder)
    got = sorted(tuple(r) for r in triples.collect())
    assert got == [
        ("<http://a/s>", "<http://a/p>", "<http://a/o>"),
        ("<http://a/s>", "<http://a/q>", '"v, \\"quoted\\""@en'),
    ]
    assert [r.line for r in rejected.collect()] == ["<http://a/s> <http://a/p> ."]


def test_csv_export_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [('"a, b"@en', "<http://x/y>"), ('"line\\nbreak \\"q\\""', "_:b1")]
    df = spark.createDataFrame(rows, "v0 string, v1 string")
    export_csv(df, ["?x", "?X"], folder + "/out")
    back = (
        spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(folder + "/out")
    )
    assert back.columns == header_names(["?x", "?X"]) == ["?x", "?X#2"]
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_stage_runs_once(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stage"
    calls = []

    def write(folder):
        calls.append(folder)
        spark.range(3).write.parquet(folder)

    first = run_stage(spark, base, write)
    second = run_stage(spark, base, write)
    assert first == second and len(calls) == 1
    assert spark.read.parquet(first).count() == 3


def test_stream_class_sizes_resume(spark, sf_small):
    first = sorted(tuple(r) for r in ingest.stream_class_sizes(spark, sf_small).collect())
    again = sorted(tuple(r) for r in ingest.stream_class_sizes(spark, sf_small).collect())
    assert first == again and first


def test_approximate_betweenness_with_all_sources_is_exact(spark, sf_small):
    links = [(r.src, r.dst) for r in graphs.build_graphs(spark, sf_small).collect()]
    vertices = sorted({x for e in links for x in e})
    got = {r.term: r.betweenness for r in
           centrality.approx_instance_betweenness(spark, sf_small, n_sources=10 * len(vertices)).collect()}
    want = brandes(links, vertices)
    for v in vertices:
        assert got[v] == pytest.approx(want[v], rel=1e-9, abs=1e-15)
