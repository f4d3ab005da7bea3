"""Counts over the triple set: class pairs, class sizes, degrees, predicates.

Most statistics are a ``groupBy`` with map-side partial aggregation, so a hot
key (the ``rdf:type Student`` scan, a hub institute) is pre-aggregated inside
each task before the shuffle and never lands whole in one task.  Those that join
links with classes deal both out in shares of a fixed size; there a hub takes a
task's time, but not its memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rdfloom.functions.terms import RDF_TYPE, is_literal
from rdfloom.operators.graph import entity_type_index, link_triples, links
from rdfloom.sources.store import tasks_for

# Relative standard deviation of the HyperLogLog++ sketches used by the
# approximate statistics; the 5% error budget is about three of these.
APPROX_RSD = 0.015
# Groups whose sketch estimate is at most this are recounted exactly, which
# keeps small counts exact (an estimate of 200 is far above a true 100).
EXACT_BELOW = 200


def class_pair_cardinality(triples: DataFrame) -> DataFrame:
    """Per (subject class, predicate, object class): links and distinct objects.

    Both ends must be typed; a multi-typed end counts in every combination.
    """
    return (
        _class_pair_rows(triples)
        .groupBy("s_class", "p", "o_class")
        .agg(F.sum("n").alias("n_links"), F.countDistinct("dst").alias("n_objects"))
    )


def _class_pair_rows(triples: DataFrame) -> DataFrame:
    """Links ``n`` per (subject class, predicate, object, object class).

    Links are dealt out by subject, then by object, in shares of a fixed size.  The
    links of an object are added up where they arrive, before its classes are looked
    up, so a hub takes no more memory than other objects.
    """
    tasks = tasks_for(triples)
    pairs = entity_type_index(triples).where(F.col("class").isNotNull())
    src_c = pairs.select(F.col("term").alias("src"), F.col("class").alias("s_class")).repartition(tasks, "src")
    dst_c = pairs.select(F.col("term").alias("dst"), F.col("class").alias("o_class")).repartition(tasks, "dst")
    of_class = links(triples).repartition(tasks, "src").join(src_c, "src").select("s_class", "p", "dst")
    reached = of_class.repartition(tasks, "dst").groupBy("s_class", "p", "dst").agg(F.count(F.lit(1)).alias("n"))
    return reached.join(dst_c, "dst").select("s_class", "p", "o_class", "dst", "n")


def approx_class_pair_cardinality(triples: DataFrame) -> DataFrame:
    """Like ``class_pair_cardinality`` with sketch-estimated distinct objects.

    ``n_links`` is exact.  Groups whose estimate is small are recounted
    exactly, so small counts are exact and large ones are within a few percent.
    """
    keys = ["s_class", "p", "o_class"]
    rows = _class_pair_rows(triples)
    est = rows.groupBy(*keys).agg(
        F.sum("n").alias("n_links"),
        F.approx_count_distinct("dst", APPROX_RSD).alias("n_est"),
    )
    small = est.where(F.col("n_est") <= EXACT_BELOW).select(*keys)
    exact = rows.join(small, keys, "left_semi").groupBy(*keys).agg(F.countDistinct("dst").alias("n_exact"))
    return est.join(exact, keys, "left").select(
        *keys, "n_links", F.coalesce("n_exact", "n_est").cast("bigint").alias("n_objects")
    )


def link_endpoints(triples: DataFrame) -> DataFrame:
    """Every endpoint of every link, as a bag: a self-loop gives two rows."""
    lk = link_triples(triples)
    return lk.select(F.col("s").alias("term")).unionAll(lk.select(F.col("o").alias("term")))


def _dealt_by_term(triples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Link endpoints and ``(term, class)`` pairs, dealt out by term in shares of a fixed size."""
    tasks = tasks_for(triples)
    return link_endpoints(triples).repartition(tasks, "term"), entity_type_index(triples).repartition(tasks, "term")


def class_frequency(triples: DataFrame) -> DataFrame:
    """Per class: distinct entities of that class that touch at least one link."""
    ends, types = _dealt_by_term(triples)
    return (
        types.join(ends.distinct(), "term", "left_semi")
        .groupBy("class")
        .agg(F.count(F.lit(1)).alias("n_entities"))
    )


def entity_degrees(triples: DataFrame) -> DataFrame:
    """Out- and in-degree of every term that is an endpoint of a link."""
    lk = link_triples(triples)
    rows = lk.select(F.col("s").alias("term"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionAll(
        lk.select(F.col("o").alias("term"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    )
    return rows.groupBy("term").agg(
        F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree")
    )


def class_load(triples: DataFrame) -> DataFrame:
    """Per class: summed in- and out-degree of its entities (link endpoints held).

    Degrees are reduced per entity before joining the classes, so the join
    sees one row per entity rather than one per link.
    """
    ends, types = _dealt_by_term(triples)
    degree = ends.groupBy("term").agg(F.count(F.lit(1)).alias("deg"))
    return (
        types.join(degree, "term")
        .groupBy("class")
        .agg(F.sum("deg").cast("bigint").alias("load"))
        .where(F.col("load") > 0)
    )


def hub_entities(triples: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vertices with the highest degree, ties by term; ranked from 1."""
    deg = entity_degrees(triples).select(
        "term", (F.col("out_degree") + F.col("in_degree")).alias("degree")
    )
    top = deg.orderBy(F.desc("degree"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("degree"), F.asc("term"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "degree")


def dataset_summary(triples: DataFrame) -> DataFrame:
    """One row: triples by kind, vertices, predicates and classes."""
    is_type = F.col("p") == F.lit(RDF_TYPE)
    is_lit = ~is_type & is_literal("o")
    counts = triples.agg(
        F.count(F.lit(1)).alias("n_triples"),
        F.count_if(is_type).alias("n_type"),
        F.count_if(is_lit).alias("n_literal"),
        F.count_if(~is_type & ~is_lit).alias("n_links"),
    )
    n_vertices = (
        triples.select(F.col("s").alias("term"))
        .unionByName(link_triples(triples).select(F.col("o").alias("term")))
        .distinct()
        .agg(F.count(F.lit(1)).alias("n_vertices"))
    )
    n_predicates = triples.select("p").distinct().agg(F.count(F.lit(1)).alias("n_predicates"))
    n_classes = triples.where(is_type).select("o").distinct().agg(F.count(F.lit(1)).alias("n_classes"))
    return counts.crossJoin(n_vertices).crossJoin(n_predicates).crossJoin(n_classes).select(
        *[F.col(c).cast("bigint").alias(c) for c in
          ("n_triples", "n_type", "n_literal", "n_links", "n_vertices", "n_predicates", "n_classes")]
    )


def predicate_statistics(triples: DataFrame) -> DataFrame:
    """Per predicate: triples, distinct subjects, objects and literal objects."""
    return triples.groupBy("p").agg(
        F.count(F.lit(1)).alias("n_triples"),
        F.countDistinct("s").alias("n_subjects"),
        F.countDistinct("o").alias("n_objects"),
        F.countDistinct(F.when(is_literal("o"), F.col("o"))).alias("n_literal_objects"),
    )


def approx_predicate_statistics(triples: DataFrame) -> DataFrame:
    """Per predicate: exact triples, sketch-estimated distinct subjects and objects.

    One pass of partial aggregation with HyperLogLog++ sketches; predicates
    whose estimates are small are recounted exactly from their own rows.
    """
    est = triples.groupBy("p").agg(
        F.count(F.lit(1)).alias("n_triples"),
        F.approx_count_distinct("s", APPROX_RSD).alias("s_est"),
        F.approx_count_distinct("o", APPROX_RSD).alias("o_est"),
    )

    def exact(col: str, est_col: str, name: str) -> DataFrame:
        small = est.where(F.col(est_col) <= EXACT_BELOW).select("p")
        return triples.join(small, "p", "left_semi").groupBy("p").agg(F.countDistinct(col).alias(name))

    return (
        est.join(exact("s", "s_est", "s_exact"), "p", "left")
        .join(exact("o", "o_est", "o_exact"), "p", "left")
        .select(
            "p", "n_triples",
            F.coalesce("s_exact", "s_est").cast("bigint").alias("n_subjects"),
            F.coalesce("o_exact", "o_est").cast("bigint").alias("n_objects"),
        )
    )


def min_max_normalize(df: DataFrame, col: str, out: str = "norm") -> DataFrame:
    """Add ``(x - min) / (max - min)`` over all rows; 0 when max equals min.

    The bounds are one aggregate row joined back by broadcast.
    """
    bounds = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    x = F.col(col).cast("double")
    norm = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        F.try_divide(x - F.col("_lo"), (F.col("_hi") - F.col("_lo")).cast("double"))
    )
    return df.crossJoin(F.broadcast(bounds)).withColumn(out, F.coalesce(norm, F.lit(0.0))).drop("_lo", "_hi")


def minmax_expr(col: str, lo: str, hi: str) -> Column:
    """``(col - lo) / (hi - lo)`` with 0 when ``hi == lo``."""
    return F.when(F.col(hi) == F.col(lo), F.lit(0.0)).otherwise(
        (F.col(col) - F.col(lo)) / (F.col(hi) - F.col(lo))
    )
