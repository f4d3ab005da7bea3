"""Graph views of a triple table: entities, links, classes, dictionaries.

All functions take the distinct triple table ``(s, p, o)`` (or the ontology's)
and return DataFrames.  Each view needs at most one shuffle on its grouping
key; per-entity arrays hold an entity's own classes or attributes only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rdfloom.functions.terms import RDF_TYPE, is_literal
from rdfloom.sources.store import stored


def type_triples(triples: DataFrame) -> DataFrame:
    return triples.where(F.col("p") == F.lit(RDF_TYPE))


def literal_triples(triples: DataFrame) -> DataFrame:
    return triples.where((F.col("p") != F.lit(RDF_TYPE)) & is_literal("o"))


def link_triples(triples: DataFrame) -> DataFrame:
    return triples.where((F.col("p") != F.lit(RDF_TYPE)) & ~is_literal("o"))


def links(triples: DataFrame) -> DataFrame:
    """Distinct instance links ``(src, p, dst)``: not rdf:type, object not a literal."""
    return link_triples(triples).select(F.col("s").alias("src"), "p", F.col("o").alias("dst"))


def entity_type_index(triples: DataFrame) -> DataFrame:
    """Distinct ``(term, class)`` pairs from rdf:type triples."""
    return type_triples(triples).select(F.col("s").alias("term"), F.col("o").alias("class"))


def entity_classes(triples: DataFrame) -> DataFrame:
    """``(term, types)``: each typed term with its sorted, distinct classes."""
    return (
        entity_type_index(triples)
        .groupBy("term")
        .agg(F.sort_array(F.collect_set("class")).alias("types"))
    )


def entities(triples: DataFrame) -> DataFrame:
    """One row per vertex (subject, or object of a link) with classes and literal attributes.

    One shuffle: subject rows carry their class or attribute, link objects
    contribute a bare row, and everything is grouped by term once.
    """
    is_type = F.col("p") == F.lit(RDF_TYPE)
    is_lit = ~is_type & is_literal("o")
    attr_type = T.StructType([T.StructField("p", T.StringType()), T.StructField("value", T.StringType())])
    subjects = triples.select(
        F.col("s").alias("term"),
        F.when(is_type, F.col("o")).alias("cls"),
        F.when(is_lit, F.struct(F.col("p").alias("p"), F.col("o").alias("value"))).alias("attr"),
    )
    objects = link_triples(triples).select(
        F.col("o").alias("term"),
        F.lit(None).cast("string").alias("cls"),
        F.lit(None).cast(attr_type).alias("attr"),
    )
    return (
        subjects.unionByName(objects)
        .groupBy("term")
        .agg(
            F.sort_array(F.collect_set("cls")).alias("types"),
            F.sort_array(F.collect_set("attr")).alias("attrs"),
        )
    )


def vertices(triples: DataFrame) -> DataFrame:
    """Distinct instance vertices: every subject and every link object."""
    return (
        triples.select(F.col("s").alias("term"))
        .unionByName(link_triples(triples).select(F.col("o").alias("term")))
        .distinct()
    )


def term_dictionary(terms: DataFrame, col: str = "term", n_buckets: int | None = None) -> DataFrame:
    """Dense ids ``0..n-1`` in ascending term order, without a single-task sort.

    Terms are range-partitioned and sorted within each bucket; the position
    inside a bucket comes from ``monotonically_increasing_id``.  The buckets are
    written once (their bounds are sampled), then each bucket's offset is
    the running total of the sizes of the buckets before it: a table with one
    row per bucket.
    """
    if n_buckets is None:
        n_buckets = int(terms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged, _ = stored(
        terms.select(F.col(col).alias("term"))
        .repartitionByRange(n_buckets, "term")
        .sortWithinPartitions("term")
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    placed = ranged.select(
        "term",
        F.shiftright("_mid", 33).alias("bucket"),
        F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("pos"),
    )
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select(
        "bucket",
        F.coalesce(
            F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("offset"),
    )
    return placed.join(F.broadcast(offsets), "bucket").select(
        "term", (F.col("offset") + F.col("pos")).cast("bigint").alias("id")
    )


def encode_links(triples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Links as ``(src_id, dst_id, p)`` using a ``(term, id)`` dictionary."""
    lk = links(triples)
    src = dictionary.select(F.col("term").alias("src"), F.col("id").alias("src_id"))
    dst = dictionary.select(F.col("term").alias("dst"), F.col("id").alias("dst_id"))
    return lk.join(src, "src").join(dst, "dst").select("src_id", "dst_id", "p")


def typed_links(triples: DataFrame) -> DataFrame:
    """Each link with the sorted class lists of both ends (empty when untyped)."""
    classes = entity_classes(triples)
    empty = F.array().cast("array<string>")
    src_c = classes.select(F.col("term").alias("src"), F.col("types").alias("src_types"))
    dst_c = classes.select(F.col("term").alias("dst"), F.col("types").alias("dst_types"))
    return (
        links(triples)
        .join(src_c, "src", "left")
        .join(dst_c, "dst", "left")
        .select(
            "src", "p", "dst",
            F.coalesce("src_types", empty).alias("src_types"),
            F.coalesce("dst_types", empty).alias("dst_types"),
        )
    )


def schema_vertices(schema: DataFrame) -> DataFrame:
    """Every subject and object of the ontology triples, literals included."""
    return schema.select(F.explode(F.array("s", "o")).alias("term")).distinct()


def schema_edges(schema: DataFrame) -> DataFrame:
    """Each ontology triple as a directed labelled edge ``(src, p, dst)``."""
    return schema.select(F.col("s").alias("src"), "p", F.col("o").alias("dst"))


def symmetrize(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, as a bag (parallel and repeated edges kept)."""
    back = edges.select(F.col("dst").alias("src"), "p", F.col("src").alias("dst"), *[c for c in edges.columns if c not in ("src", "p", "dst")])
    return edges.unionByName(back)
