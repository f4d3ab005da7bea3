"""Inputs that change, are empty or are odd; paths and assignments on small graphs worked out by hand."""

from pyspark.sql import functions as F
from rdfloom.operators.centrality import materialize
from rdfloom.operators.matching import match
from rdfloom.operators import partition
from rdfloom.plans import layout, loading, partitioning, workload
from rdfloom.plans.inputs import load_outputs
from rdfloom.sources.ntriples import parse_lines

LINES = "file string, line_no bigint, line string, file_time timestamp, ingested_at timestamp"


def lines(spark, *texts):
    return spark.createDataFrame([("f", i, t, None, None) for i, t in enumerate(texts)], LINES)


def test_new_lines_are_seen_in_the_same_session(spark, tmp_path):
    path = f"{tmp_path}/nt_lines.parquet"
    lines(spark, "<a> <b> <c> .").write.parquet(path)
    assert loading.load_instance_triples(spark, str(tmp_path)).count() == 1
    lines(spark, "<a> <b> <d> .", "bad").write.mode("append").parquet(path)
    assert loading.load_instance_triples(spark, str(tmp_path)).count() == 2
    assert loading.rejected_triple_lines(spark, str(tmp_path)).count() == 1


def test_table_without_lines(spark, tmp_path):
    lines(spark, "x").where("false").write.parquet(f"{tmp_path}/nt_lines.parquet")
    assert loading.load_instance_triples(spark, str(tmp_path)).count() == 0
    assert loading.rejected_triple_lines(spark, str(tmp_path)).count() == 0


def test_each_line_is_read_and_parsed_once(spark, tmp_path):
    lines(spark, "<a> <b> <c> .").write.parquet(f"{tmp_path}/l")
    plan = load_outputs(parse_lines(spark.read.parquet(f"{tmp_path}/l")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and plan.count("regexp_replace") == 1


def test_layout_answers_any_workload(spark, tmp_path):
    d = str(tmp_path)
    kind = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
    lines(spark, f"<a> {kind} <C> .", "<a> <p> <b> .").write.parquet(f"{d}/nt_lines.parquet")
    patterns = [("000", 0, "<a>", "<p>", "<b>", None), ("7", 0, "<a>", "<p>", "<x>", None), ("q", 0, "?s", "<p>", "?o", None)]
    spark.createDataFrame(patterns, "query_id string, pattern_no int, s string, p string, o string, select_vars string").write.parquet(f"{d}/bgp_patterns.parquet")
    spark.createDataFrame([("x", "http://x/")], "prefix string, namespace string").write.parquet(f"{d}/prefixes.parquet")
    spark.createDataFrame([("<C>", 0)], "class string, cluster int").write.parquet(f"{d}/manual_class_index.parquet")
    expected = [("000", {}), ("q", {"?s": "<a>", "?o": "<b>"})]
    for job in (workload.match_workload, layout.match_layout, layout.cold_query_export):
        assert sorted((r.query_id, r.bindings) for r in job(spark, d).collect()) == expected
    assert {r.query_id: r.n_solutions for r in layout.run_query_workload(spark, d).collect()} == {"000": 1, "7": 0, "q": 1}


def test_small_weights_are_no_ties(spark):
    edges = [("a", "p", "c", 4e-10), ("a", "p", "b", 1e-10), ("b", "p", "c", 1e-10), ("a", "p", "d", 1.0), ("c", "p", "e", 1.0), ("b", "p", "e", 1.0 + 1e-10)]
    found = partition.shortest_paths(spark.createDataFrame(edges, "src string, p string, dst string, weight double"), spark.createDataFrame([("a",)], "source string"))
    got = {r.node: (r.dist, r.hops, len(r.path)) for r in found.collect()}
    assert got["c"] == (2e-10, 2, 2)
    assert got["e"][1:] == (2, 2)  # three hops are as short within the tolerance
    assert got["a"] == (0.0, 0, 0) and got["d"] == (1.0, 1, 1)


def test_leftover_classes_spread_over_clusters(spark):
    names = [f"k{i}" for i in range(8)]
    cents = spark.createDataFrame([("k0", 1), ("k1", 2)], "class string, rank int")
    dep = spark.createDataFrame([(c, n, 1.0) for c in names[:2] for n in names[2:]], "centroid string, class string, dependence double")
    edge = "array<struct<src:string,p:string,dst:string>>"
    paths = spark.createDataFrame([(c, n, [(c, "p", n)]) for c in names[:2] for n in names[2:]], f"centroid string, node string, path {edge}")
    load = spark.createDataFrame([(n, 10) for n in names], "class string, load bigint")
    found = partition.assign_classes(dep, paths, cents, load, 1.0, 2)
    assert found.count() == 8
    assert [r.n for r in found.groupBy("cluster").agg(F.count("*").alias("n")).collect()] == [4, 4]


def test_rounds_of_assignment_do_not_grow_with_classes(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(partition, "materialize", lambda df, n: (rounds.append(n), materialize(df, n))[1])
    edge = "array<struct<src:string,p:string,dst:string>>"
    for n in (8, 40):
        names = [f"k{i}" for i in range(n)]
        pairs = [(c, x) for c in names[:2] for x in names[2:]]
        tables = [spark.createDataFrame([(*x, 1.0) for x in pairs], "centroid string, class string, dependence double"),
                  spark.createDataFrame([(c, x, [(c, "p", x)]) for c, x in pairs], f"centroid string, node string, path {edge}"),
                  spark.createDataFrame([("k0", 1), ("k1", 2)], "class string, rank int"), spark.createDataFrame([(x, 10) for x in names], "class string, load bigint")]
        assert partition.assign_classes(*tables, 1.0, 2).count() == n
    assert len(rounds) % 2 == 0 and rounds[:len(rounds) // 2] == rounds[len(rounds) // 2:] and max(rounds) == 2


def test_a_variable_selected_twice_is_one_column(spark):
    triples = spark.createDataFrame([("<a>", "<p>", "<b>"), ("<a>", "<p>", "<c>")], "s string, p string, o string")
    found, variables = match(triples, [("?x", "<p>", "?y")], ["?x", "?x"])
    assert (variables, found.collect()) == (["?x"], [("<a>",), ("<a>",)])


def test_from_text_files_to_an_answer(spark, tmp_path):
    kind = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.nt").write_text(f"<a> {kind} <A> .\n<b> {kind} <B> .\n# note\n<a> <knows> <b> .\nbroken\nalso broken\n")
    (tmp_path / "in/b.nt").write_text("<b> <name> \"B\" .\n")
    (tmp_path / "ontology.nt").write_text("<A> <knows> <B> .\n<B> <in> <C> .\n")
    d = f"{tmp_path}/data"
    loading.import_text(spark, f"{tmp_path}/in", f"{tmp_path}/ontology.nt", d)
    assert loading.rejected_triple_lines(spark, d).count() == 2
    found = partitioning.ask(spark, d, [("?x", "<knows>", "?y"), ("?y", "<name>", "?n")], ["?x", "?n"], k=2)
    assert [r.bindings for r in found.collect()] == [{"?x": "<a>", "?n": '"B"'}]
    assert {r.cluster for r in partitioning.partition_graph(spark, d, 2).collect()} <= {0, 1, 2}
