"""Implied types and drift on a small graph worked out by hand."""

from rdfloom.plans import ontology

TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"


def dataset(spark, folder, triples, schema):
    kinds = "file string, line_no bigint, line string, file_time timestamp, ingested_at timestamp"
    spark.createDataFrame([("f", i, f"{t} .", None, None) for i, t in enumerate(triples)], kinds).write.parquet(f"{folder}/nt_lines.parquet")
    spark.createDataFrame(list(enumerate(schema)), "line_no bigint, line string").write.parquet(f"{folder}/schema_lines.parquet")
    return str(folder)


def test_subclasses_and_drift(spark, tmp_path):
    sub = ontology.SUBCLASS
    d = dataset(spark, tmp_path, [f"<a> {TYPE} <C>", f"<b> {TYPE} <D>", f"<b> {TYPE} <X>", "<a> <p> <b>", "<a> <q> <b>"],
                [f"<C> {sub} <B>", f"<B> {sub} <A>", f"<A> {sub} <B>", '<C> <note> "x"', "<A> <p> <D>", "<C> <q> <X>", "<D> <q> <C>"])
    assert sorted(map(tuple, ontology.materialize_types(spark, d).collect())) == [("<a>", "<A>"), ("<a>", "<B>")]
    assert sorted(map(tuple, ontology.schema_drift(spark, d).collect())) == [
        ("<A>", "<p>", "<D>", 0, "declared"), ("<C>", "<p>", "<D>", 1, "inherited"), ("<C>", "<p>", "<X>", 1, "undeclared"),
        ("<C>", "<q>", "<D>", 1, "undeclared"), ("<C>", "<q>", "<X>", 1, "declared"), ("<D>", "<q>", "<C>", 0, "declared")]
