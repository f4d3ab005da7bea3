"""Laws of placement, routing, partitioning and the streaming ingest."""

from __future__ import annotations

import collections
import contextlib
import io
import random
import re
import tempfile

import pytest

from pyspark.sql import functions as F

from compare import bag
from rdfloom.functions.terms import RDF_TYPE
from rdfloom.plans import layout, loading, partitioning, workload
from rdfloom.streaming import ingest


def test_layout_is_lossless_with_one_primary(spark, sf_small):
    audit = layout.audit_layout(spark, sf_small).first()
    assert audit.n_missing == 0 and audit.n_extra == 0 and audit.n_bad_primary == 0
    assert audit.replication_factor >= 1.0


def test_layout_answers_equal_whole_graph_answers(spark, sf_small):
    whole = bag([tuple(r) for r in workload.match_workload(spark, sf_small).collect()])
    routed = bag([tuple(r) for r in layout.match_layout(spark, sf_small).collect()])
    assert whole == routed
    counts = {r.query_id: r.n_solutions for r in workload.count_matches(spark, sf_small).collect()}
    warm = {r.query_id: r.n_solutions for r in layout.run_query_workload(spark, sf_small).collect()}
    assert counts == warm
    per_query = collections.Counter(q for q, _ in whole.elements())
    assert all(counts[q] == per_query.get(q, 0) for q in counts)


def test_cold_export_rows_equal_warm_rows(spark, sf_small):
    cold = bag([tuple(r) for r in layout.cold_query_export(spark, sf_small).collect()])
    whole = bag([tuple(r) for r in workload.match_workload(spark, sf_small).collect()])
    assert cold == whole


def test_routing_reads_one_slice_per_anchored_pattern(spark, sf_small):
    plan = layout.translate_queries(spark, sf_small)
    k = layout.class_index(spark, sf_small).first().k
    clusters = [r.cluster for r in plan.collect() if r.cluster is not None]
    assert clusters and all(0 <= c <= k for c in clusters)
    df = layout.scan_layout_slice(spark, sf_small)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert filters and "cluster" in filters[0] and "p_key" in filters[0], plan


def test_predicate_keys_are_safe_and_distinct(spark, sf_small):
    keys = loading.predicate_storage_keys(spark, sf_small).collect()
    assert len({r.p_key for r in keys}) == len(keys)
    for r in keys:
        assert re.fullmatch(r"[a-z0-9_]{1,128}", r.p_key), r.p_key


def test_partitioning_laws(spark, sf_small):
    top = partitioning.top_classes(spark, sf_small).collect()
    assign = partitioning.assign_classes(spark, sf_small)
    pairs = {(r["class"], r.cluster) for r in assign.collect()}
    for r in top:
        assert (r["class"], r.rank - 1) in pairs
    assert all(0 <= c < partitioning.K for _, c in pairs)
    dep_nodes = {r["class"] for r in partitioning.dependence(spark, sf_small).collect()}
    assert dep_nodes <= {c for c, _ in pairs}
    placed = partitioning.partition_graph(spark, sf_small)
    triples = loading.load_instance_triples(spark, sf_small)
    assert placed.select("s", "p", "o").distinct().exceptAll(triples).count() == 0
    assert triples.exceptAll(placed.select("s", "p", "o").distinct()).count() == 0
    primaries = placed.groupBy("s", "p", "o").agg(F.count_if("is_primary").alias("n"))
    assert primaries.where(F.col("n") != 1).count() == 0


def test_streaming_ingest_equals_batch_load(spark, sf_small):
    batch = loading.load_instance_triples(spark, sf_small)
    streamed = ingest.stream_load_triples(spark, sf_small)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    again = ingest.stream_load_triples(spark, sf_small)
    assert again.count() == batch.count()


def test_layout_upsert_equals_placement_of_latest_triples(spark, sf_small):
    first = ingest.incremental_layout_upsert(spark, sf_small)
    second = ingest.incremental_layout_upsert(spark, sf_small)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_pruning_report_laws(spark, sf_small):
    rows = layout.layout_pruning_report(spark, sf_small).collect()
    plan = layout.translate_queries(spark, sf_small).collect()
    assert len(rows) == len(plan)
    for r in rows:
        if r.cluster is None:
            assert r.n_slice_rows == r.n_whole_rows
        else:
            assert r.n_slice_rows <= r.n_whole_rows


@pytest.mark.parametrize("k,seed", [(1, 0), (3, 1), (6, 2)])
def test_counts_do_not_depend_on_the_class_index(spark, sf_small, k, seed):
    """Random class indexes (with repeats) route the workload to the same answers."""
    from rdfloom.operators import layout as lay
    from rdfloom.operators.matching import match
    from rdfloom.plans.inputs import instance_triples
    from rdfloom.plans.patterns import expanded_patterns, workload as definitions
    from rdfloom.sources.layout import read_layout, slice_of, write_layout

    rnd = random.Random(seed)
    triples = instance_triples(spark, sf_small)
    classes = sorted(r.o for r in triples.where(F.col("p") == RDF_TYPE).select("o").distinct().collect())
    pairs = [(c, rnd.randrange(k)) for c in classes if rnd.random() < 0.8]
    pairs += [(c, rnd.randrange(k)) for c in rnd.sample(classes, min(3, len(classes)))]
    index = spark.createDataFrame(sorted(set(pairs)), "class string, cluster int")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/layout"
    write_layout(lay.place_triples(triples, index, k), folder)
    placed = read_layout(spark, folder)
    plan = lay.route_patterns(
        expanded_patterns(spark, sf_small).select("query_id", "pattern_no", "s", "p", "o"),
        triples, index, lay.cluster_sizes(placed),
    ).collect()
    routed = {(r.query_id, r.pattern_no): (r.cluster, r.p, r.p_key) for r in plan}
    expected = {r.query_id: r.n_solutions for r in workload.count_matches(spark, sf_small).collect()}
    for q in definitions(spark, sf_small):
        keys = sorted(x for x in routed if x[0] == q.query_id)
        scans = [slice_of(placed, *routed[x][:2], key=routed[x][2]).select("s", "p", "o") for x in keys]
        df, _ = match(None, q.patterns, q.select, scans=scans)
        assert df.count() == expected[q.query_id], q.query_id


def test_partitioned_workload_counts_equal_whole_graph_counts(spark, sf_small):
    whole = {r.query_id: r.n_solutions for r in workload.count_matches(spark, sf_small).collect()}
    routed = {r.query_id: r.n_solutions for r in partitioning.run_partitioned_workload(spark, sf_small).collect()}
    assert routed == whole


def test_assignment_balance_adds_up(spark, sf_small):
    rows = partitioning.assignment_balance(spark, sf_small).collect()
    placed = partitioning.partition_graph(spark, sf_small).count()
    assert sum(r.n_triples for r in rows) == placed
    assigned = partitioning.assign_classes(spark, sf_small).collect()
    assert sum(r.n_classes for r in rows) == len(assigned)
    assert all(0 <= r.n_replicated <= r.n_classes for r in rows)


def test_storage_keys_are_the_same_for_frequent_and_rare_predicates(spark, monkeypatch):
    from rdfloom.functions.terms import predicate_key
    from rdfloom.sources import layout as files

    monkeypatch.setattr(files, "COMMON_PREDICATES", 1)
    rows = [("<s>", p, "<o>") for p in ["<http://x/a-b>"] * 3 + ["<http://x/A_b>"] * 2 + ["<q>"]]
    triples = spark.createDataFrame(rows, "s string, p string, o string")
    keyed = files.with_keys(triples, triples)
    assert keyed.count() == len(rows)
    assert keyed.where(F.col("p_key") != predicate_key("p")).isEmpty()
