"""Dependency-aware partitioning: score the schema, pick centroids, assign classes.

The ontology graph is small (classes and relations), while the instance data
is large; the expensive inputs here are per-class statistics reduced from the
instance data beforehand (``stats``).  Everything stays in DataFrames so the
same code serves any ontology size, and the iterative parts (weighted
shortest paths, assignment rounds) checkpoint each round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rdfloom.operators.centrality import materialize
from rdfloom.operators.graph import symmetrize
from rdfloom.operators.stats import minmax_expr

# Distances that differ by less than this share of them count as equal.
TIE = 1e-9


def class_importance(vertices: DataFrame, betweenness: DataFrame, frequency: DataFrame) -> DataFrame:
    """``(class, betweenness, frequency, importance)`` for every schema vertex.

    ``importance = minmax(betweenness) + minmax(frequency)`` over the schema
    vertices; a vertex without instances has frequency 0.
    """
    df = (
        vertices.select(F.col("term").alias("class"))
        .join(betweenness.select(F.col("term").alias("class"), "betweenness"), "class", "left")
        .join(frequency.select("class", F.col("n_entities").alias("frequency")), "class", "left")
        .select(
            "class",
            F.coalesce("betweenness", F.lit(0.0)).alias("betweenness"),
            F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        )
    )
    bounds = df.agg(
        F.min("betweenness").alias("b_lo"), F.max("betweenness").alias("b_hi"),
        F.min("frequency").cast("double").alias("f_lo"), F.max("frequency").cast("double").alias("f_hi"),
    )
    return df.crossJoin(F.broadcast(bounds)).select(
        "class", "betweenness", "frequency",
        (minmax_expr("betweenness", "b_lo", "b_hi") + minmax_expr("frequency", "f_lo", "f_hi")).alias("importance"),
    )


def top_classes(importance: DataFrame, k: int) -> DataFrame:
    """The ``k`` most important IRI classes, ties by class; ``rank`` from 1."""
    cand = importance.where(F.col("class").contains("http"))
    top = cand.orderBy(F.desc("importance"), F.asc("class")).limit(k)
    w = Window.orderBy(F.desc("importance"), F.asc("class"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "class", "importance")


def closeness(edges: DataFrame, cardinality: DataFrame, n_vertices: int) -> DataFrame:
    """Add ``closeness = (1 + n) / n + n_objects / n_links`` to ``(src, p, dst)`` edges.

    The class-pair row is looked up as ``(src, p, dst)``, then reversed as
    ``(dst, p, src)``; without either the ratio is 0.
    """
    ratio = cardinality.select(
        "s_class", "p", "o_class", (F.col("n_objects") / F.col("n_links")).alias("r")
    )
    fwd = ratio.select(F.col("s_class").alias("src"), "p", F.col("o_class").alias("dst"), F.col("r").alias("r_fwd"))
    back = ratio.select(F.col("o_class").alias("src"), "p", F.col("s_class").alias("dst"), F.col("r").alias("r_back"))
    base = (1.0 + n_vertices) / n_vertices if n_vertices else 0.0
    return (
        edges.join(fwd, ["src", "p", "dst"], "left")
        .join(back, ["src", "p", "dst"], "left")
        .withColumn("closeness", F.lit(base) + F.coalesce("r_fwd", "r_back", F.lit(0.0)))
        .drop("r_fwd", "r_back")
    )


def weight_edges(schema_edges: DataFrame, cardinality: DataFrame, importance: DataFrame, n_vertices: int) -> DataFrame:
    """Directed weights on the two-way schema graph: ``importance(dst) / closeness``."""
    two_way = symmetrize(schema_edges)
    imp = importance.select(F.col("class").alias("dst"), F.col("importance").alias("imp_dst"))
    return (
        closeness(two_way, cardinality, n_vertices)
        .join(imp, "dst", "left")
        .select("src", "p", "dst", (F.coalesce("imp_dst", F.lit(0.0)) / F.col("closeness")).alias("weight"))
    )


_EDGE = "struct<src:string,p:string,dst:string>"


def least_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Least total weight ``(source, node, dist)`` to every reachable vertex.

    Bellman-Ford rounds over all sources at once: vertices that came nearer in
    the last round relax their out-edges, until none does.
    """
    best, _ = materialize(sources.select("source", F.col("source").alias("node"), F.lit(0.0).alias("dist")).distinct(), 0)
    changed = best
    for r in count(1):
        near = changed.join(edges, changed["node"] == edges["src"]).select(
            "source", F.col("dst").alias("node"), (F.col("dist") + F.col("weight")).alias("new"))
        near = near.groupBy("source", "node").agg(F.min("new").alias("new"))
        merged = best.join(near, ["source", "node"], "full").withColumn("nearer", F.col("new") < F.coalesce("dist", F.lit(float("inf"))))
        merged, _ = materialize(merged.select(
            "source", "node", F.least("dist", "new").alias("dist"), F.coalesce("nearer", F.lit(False)).alias("nearer")), r)
        best = merged.drop("nearer")
        changed, n_changed = materialize(merged.where("nearer").drop("nearer"), r)
        if n_changed == 0:
            return best


def shortest_paths(weighted: DataFrame, sources: DataFrame) -> DataFrame:
    """Least-weight distance, fewest hops and one path from each source to each reachable vertex.

    Once the least distances are known, an edge lies on a shortest path if it
    accounts for the difference of its ends' distances, within ``TIE``.  A
    breadth-first search over those edges finds the paths with fewest hops; of
    several, the one whose text comes first is taken.  Returns ``(source, node,
    dist, hops, path)``.
    """
    # The edges are read by every round: materialize them once.
    edges, _ = materialize(weighted.select("src", "p", "dst", "weight"), 0)
    dist = least_distances(edges, sources)
    ends = dist.select("source", F.col("node").alias("dst"), F.col("dist").alias("at_dst"))
    tight = dist.withColumnRenamed("node", "src").join(edges, "src").join(ends, ["source", "dst"]).where(
        F.col("dist") + F.col("weight") - F.col("at_dst") <= TIE * F.abs("at_dst"))
    tight, _ = materialize(tight.select("source", "src", "p", "dst"), 0)
    level = sources.select("source", F.col("source").alias("node"), F.lit(0).alias("hops"), F.array().cast(f"array<{_EDGE}>").alias("path")).distinct()
    level, _ = materialize(level, 0)
    found = level
    for r in count(1):
        step = level.withColumnRenamed("node", "src").join(tight, ["source", "src"]).join(
            found.select("source", F.col("node").alias("dst")), ["source", "dst"], "left_anti")
        path = F.concat("path", F.array(F.struct("src", "p", "dst")))
        step = step.select("source", F.col("dst").alias("node"), path.alias("path")).groupBy("source", "node").agg(
            F.min(F.struct(F.to_json("path").alias("text"), "path")).alias("b"))
        level, rows = materialize(step.select("source", "node", F.lit(r).alias("hops"), F.col("b.path").alias("path")), r)
        if rows == 0:
            return dist.join(found, ["source", "node"]).select("source", "node", "dist", "hops", "path")
        found, _ = materialize(found.unionByName(level), r)


def dependence(paths: DataFrame, importance: DataFrame, centroids: DataFrame) -> DataFrame:
    """How strongly each non-centroid vertex depends on each centroid.

    ``x = importance(centroid) - dist``; ``m = minmax(x)`` over all path rows
    (centroids and the centroid itself included); ``dependence = m / hops^2``.
    """
    imp = importance.select(F.col("class").alias("centroid"), F.col("importance").alias("imp"))
    x = paths.join(imp, "centroid", "left").withColumn("x", F.coalesce("imp", F.lit(0.0)) - F.col("dist"))
    bounds = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    cents = centroids.select(F.col("class").alias("node"))
    return (
        x.crossJoin(F.broadcast(bounds))
        .join(cents, "node", "left_anti")
        .select(
            "centroid", F.col("node").alias("class"),
            (minmax_expr("x", "lo", "hi") / (F.col("hops") * F.col("hops")).cast("double")).alias("dependence"),
        )
    )


def rank_dependents(dep: DataFrame) -> DataFrame:
    """Per centroid, dependents ranked by falling dependence, ties by class."""
    w = Window.partitionBy("centroid").orderBy(F.desc("dependence"), F.asc("class"))
    return dep.withColumn("rank", F.row_number().over(w).cast("int"))


def assign_classes(dep: DataFrame, paths: DataFrame, centroids: DataFrame, load: DataFrame,
                   cap: float, k: int) -> DataFrame:
    """Assign classes to the clusters of the centroids under a load cap.

    Round ``j`` (1..k): each unassigned class proposes to its j-th best
    centroid.  A cluster orders its proposals by dependence, then class; each
    path class the cluster lacks is charged to the first proposal needing it.
    The cluster accepts the longest prefix in which every proposal keeps its
    load below ``cap``, costs nothing, or is its first acceptance ever.  An
    accepted class joins with every class on its path (replication).  Classes
    left after k rounds are dealt out evenly to the clusters that reach them, in
    one step.  Returns ``(class, cluster)``.
    """
    # Inputs read by every round are materialized once.
    cents, _ = materialize(
        centroids.select(F.col("class").alias("centroid"), (F.col("rank") - 1).cast("int").alias("cluster")), 0
    )
    loads, _ = materialize(load.select("class", F.col("load").cast("double").alias("load")), 0)
    # Classes on the path from each centroid to each vertex (the vertex included).
    path_classes = paths.select("centroid", F.col("node").alias("class"), F.explode("path.dst").alias("member"))
    path_classes, _ = materialize(path_classes, 0)
    prefs = dep.join(cents, "centroid").withColumn(
        "choice",
        F.row_number().over(Window.partitionBy("class").orderBy(F.desc("dependence"), F.asc("centroid"))),
    )
    prefs, _ = materialize(prefs, 0)
    assigned = cents.select(F.col("centroid").alias("class"), "cluster")
    assigned, _ = materialize(assigned, 0)
    accepted_any = cents.select("cluster", F.lit(False).alias("has_accepted"))

    def cluster_loads(a: DataFrame) -> DataFrame:
        return a.join(loads, "class", "left").groupBy("cluster").agg(
            F.sum(F.coalesce("load", F.lit(0.0))).alias("cl_load")
        )

    for j in range(1, k + 1):
        pending = prefs.where(F.col("choice") == j).join(assigned.select("class").distinct(), "class", "left_anti")
        w_order = Window.partitionBy("cluster").orderBy(F.desc("dependence"), F.asc("class"))
        props = pending.withColumn("pos", F.row_number().over(w_order))
        need = (
            props.join(path_classes, ["centroid", "class"])
            .join(assigned.withColumnRenamed("class", "member"), ["member", "cluster"], "left_anti")
        )
        first = need.groupBy("cluster", "member").agg(F.min("pos").alias("pos"))
        charged = first.join(loads.withColumnRenamed("class", "member"), "member", "left").groupBy("cluster", "pos").agg(
            F.sum(F.coalesce("load", F.lit(0.0))).alias("cost")
        )
        scored = (
            props.join(charged, ["cluster", "pos"], "left")
            .withColumn("cost", F.coalesce("cost", F.lit(0.0)))
            .join(cluster_loads(assigned), "cluster", "left")
            .join(accepted_any, "cluster", "left")
            .withColumn(
                "run", F.coalesce("cl_load", F.lit(0.0))
                + F.sum("cost").over(w_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
            )
            .withColumn(
                "ok", (F.col("run") < F.lit(cap)) | (F.col("cost") == 0)
                | ((F.col("pos") == 1) & ~F.coalesce("has_accepted", F.lit(False)))
            )
        )
        first_bad = scored.where(~F.col("ok")).groupBy("cluster").agg(F.min("pos").alias("bad"))
        taken = scored.join(first_bad, "cluster", "left").where(
            F.col("bad").isNull() | (F.col("pos") < F.col("bad"))
        ).select("centroid", "class", "cluster")
        added = taken.join(path_classes, ["centroid", "class"]).select(F.col("member").alias("class"), "cluster")
        assigned, _ = materialize(
            assigned.unionByName(taken.select("class", "cluster")).unionByName(added).distinct(), j
        )
        accepted_any, _ = materialize(
            accepted_any.join(taken.select("cluster").distinct().withColumn("now", F.lit(True)), "cluster", "left")
            .select("cluster", (F.col("has_accepted") | F.coalesce("now", F.lit(False))).alias("has_accepted")),
            j,
        )

    # What is left goes round the clusters that reach it, large classes first, beginning with the emptiest cluster.
    left = dep.select("class", "centroid").join(cents, "centroid").join(assigned.select("class").distinct(), "class", "left_anti")
    left = left.join(cluster_loads(assigned), "cluster", "left").groupBy("class").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("cl_load", F.lit(0.0)).alias("load"), "cluster"))).alias("open"))
    turn = F.row_number().over(Window.partitionBy("open").orderBy(F.desc("load"), "class")) - 1
    dealt = left.join(loads, "class", "left").withColumn("turn", turn)
    dealt = dealt.select("class", F.expr("open[turn % size(open)].cluster").alias("cluster"))
    return assigned.unionByName(dealt).select("class", F.col("cluster").cast("int").alias("cluster")).distinct()
