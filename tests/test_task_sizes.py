"""Large tables are shuffled in as many tasks as their rows need."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from rdfloom.functions.terms import RDF_TYPE
from rdfloom.operators.identity import SAME_AS, canonical_terms, merge_terms, same_as_links
from rdfloom.operators.layout import entity_predicate_index, route_patterns
from rdfloom.operators.stats import approx_class_pair_cardinality, class_frequency, class_load, class_pair_cardinality
from rdfloom.plans.layout import prune_variable_predicates
from rdfloom.plans.ontology import unstated
from rdfloom.sources import store
from rdfloom.streaming.ingest import delivery_triples

N = 400


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_TASK", 10)


def tasks(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_entity_predicate_index(spark, small_tasks):
    rows = [(f"<e{i}>", p, o) for i in range(N) for p, o in ((RDF_TYPE, "<C>"), ("<in>", "<hub>"), ("<in>", "<e0>"))]
    triples = spark.createDataFrame(rows, "s string, p string, o string")
    index = entity_predicate_index(triples.withColumn("cluster", F.lit(0)), triples)
    want = {(0, f"<e{i}>", "s", p) for i in range(N) for p in (RDF_TYPE, "<in>")} | {(0, "<C>", "o", RDF_TYPE), (0, "<e0>", "o", "<in>")}
    found = list(map(tuple, index.collect()))
    assert set(found) == want and len(found) == len(want)
    assert tasks(index) > 20


def test_unstated_types(spark, small_tasks):
    stated = spark.createDataFrame([(f"<e{i}>", "<C>") for i in range(N)] + [("<e0>", "<B>")], "term string, class string")
    implied = stated.where("class = '<C>'").select("term", F.lit("<B>").alias("class"))
    new = unstated(stated, implied.unionByName(implied))
    assert sorted(map(tuple, new.collect())) == sorted((f"<e{i}>", "<B>") for i in range(1, N))
    assert tasks(new) > 20


def test_merged_terms(spark, small_tasks):
    rows = [(f"<e{i}>", "<p>", o) for i in range(N) for o in ("<a>", "<b>")] + [("<a>", SAME_AS, "<b>")]
    triples = spark.createDataFrame(rows, "s string, p string, o string")
    merged = merge_terms(triples.unionByName(triples), canonical_terms(same_as_links(triples)))
    assert sorted(map(tuple, merged.collect())) == sorted((f"<e{i}>", "<p>", "<a>") for i in range(N))
    assert tasks(merged) > 20


def test_delivered_triples(spark, small_tasks):
    lines = spark.createDataFrame([("f", i, f"<e{i // 2}> <p> <o> .") for i in range(2 * N)], "file string, line_no bigint, line string")
    found = delivery_triples(lines.withColumn("ingested_at", F.lit("2024-01-01").cast("timestamp")))
    assert sorted(r.s for r in found.collect()) == sorted(f"<e{i}>" for i in range(N))
    assert tasks(found) > 20


@pytest.fixture
def memberships(spark):
    """Members of two classes that all link to one hub twice, and a hub of two classes."""
    rows = [(f"<e{i}>", p, o) for i in range(N) for p, o in ((RDF_TYPE, "<C>" if i % 2 else "<B>"), ("<in>", "<hub>"), ("<at>", "<hub>"))]
    return spark.createDataFrame(rows + [("<hub>", RDF_TYPE, "<H>"), ("<hub>", RDF_TYPE, "<B>")], "s string, p string, o string")


def shuffles(df):
    """How the rows of each shuffle that was asked for with a number of tasks are dealt out."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]


def test_class_pairs(small_tasks, memberships):
    want = sorted((c, p, h, N // 2, 1) for c in ("<B>", "<C>") for p in ("<at>", "<in>") for h in ("<B>", "<H>"))
    for count in (class_pair_cardinality, approx_class_pair_cardinality):
        found = count(memberships)
        assert sorted(map(tuple, found.collect())) == want
        assert shuffles(found)


def test_class_frequency(small_tasks, memberships):
    found = class_frequency(memberships)
    assert sorted(map(tuple, found.collect())) == [("<B>", N // 2 + 1), ("<C>", N // 2), ("<H>", 1)]
    assert shuffles(found)


def test_class_load(small_tasks, memberships):
    found = class_load(memberships)
    assert sorted(map(tuple, found.collect())) == [("<B>", 3 * N), ("<C>", N), ("<H>", 2 * N)]
    assert shuffles(found)


def test_routing_leaves_triples_where_they_are(spark, memberships):
    patterns = spark.createDataFrame([("q", 0, "<e1>", "<in>", "?x")], "query_id string, pattern_no int, s string, p string, o string")
    index = spark.createDataFrame([("<C>", 1), ("<B>", 0)], "class string, cluster int")
    sizes = spark.createDataFrame([(0, 9), (1, 9)], "cluster int, n_triples bigint")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        routed = route_patterns(patterns, memberships, index, sizes)
        assert [(r.cluster, r.p) for r in routed.collect()] == [(1, "<in>")]
        assert "BroadcastHashJoin [s#" in routed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_pruning_leaves_the_index_where_it_is(spark, tmp_path):
    d = str(tmp_path)
    lines = [("f", i, f"<a> {p} {o} .", None, None) for i, (p, o) in enumerate([(RDF_TYPE, "<C>"), ("<p>", "<b>"), ("<q>", "<b>")])]
    patterns = [("q", 0, "<a>", "?p", "?o", None), ("q", 1, "?s", "?p", "<b>", None), ("q", 2, "?s", "<p>", "?o", None)]
    for name, rows, schema in (
        ("nt_lines", lines, "file string, line_no bigint, line string, file_time timestamp, ingested_at timestamp"),
        ("bgp_patterns", patterns, "query_id string, pattern_no int, s string, p string, o string, select_vars string"),
        ("prefixes", [("x", "http://x/")], "prefix string, namespace string"),
        ("manual_class_index", [("<C>", 0)], "class string, cluster int"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{d}/{name}.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pruned = prune_variable_predicates(spark, d)
        assert {(r.pattern_no, r.p) for r in pruned.collect()} == {(0, RDF_TYPE), (0, "<p>"), (0, "<q>"), (1, None)}
        assert "SortMergeJoin [term#" not in pruned._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
