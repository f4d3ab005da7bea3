"""Placement of triples into clusters and the indexes that route queries.

A class index maps classes to cluster numbers ``0..k-1``; cluster ``k`` is
the residual.  Placement copies each triple to every cluster holding a class
of its subject or object, so that a cluster holding class C holds every triple
that touches an entity of class C.  That invariant lets a query pattern
anchored on C (or on an entity of class C) read one cluster only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom.functions.terms import RDF_TYPE, is_literal, is_variable, predicate_key
from rdfloom.operators.graph import entity_type_index
from rdfloom.sources.store import tasks_for

EMPTY_INTS = "array<int>"


def class_index(index: DataFrame) -> tuple[DataFrame, int]:
    """``(class, clusters, k)`` from ``(class, cluster)`` pairs, and ``k``.

    ``k = 1 + largest cluster number``; the clusters of a class are distinct
    and ascending.  Only ``k`` (one number) is read back to the driver.
    """
    pairs = index.select("class", F.col("cluster").cast("int").alias("cluster")).distinct()
    k_row = pairs.agg(F.max("cluster").alias("m")).first()
    k = 0 if k_row["m"] is None else int(k_row["m"]) + 1
    grouped = pairs.groupBy("class").agg(F.sort_array(F.collect_set("cluster")).alias("clusters"))
    return grouped.select("class", "clusters", F.lit(k).cast("int").alias("k")), k


def entity_clusters(triples: DataFrame, index: DataFrame) -> DataFrame:
    """``(term, clusters)``: the index clusters of all classes of each typed term."""
    pairs = index.select("class", F.col("cluster").cast("int").alias("cluster")).distinct()
    return (
        entity_type_index(triples)
        .join(pairs, "class")
        .groupBy("term")
        .agg(F.sort_array(F.collect_set("cluster")).alias("clusters"))
    )


def place_triples(triples: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """Copy each triple to the clusters of its endpoints' classes, else to cluster ``k``.

    Two left joins attach the cluster lists of subject and object (literal
    objects never have classes and skip the second lookup); the union of the
    lists is exploded.  ``is_primary`` marks the copy in the lowest cluster.
    Adaptive execution splits the skewed object keys (class IRIs of type
    triples, hub entities) of the second join.
    """
    ec = entity_clusters(triples, index)
    subj = ec.select(F.col("term").alias("s"), F.col("clusters").alias("c_s"))
    obj = ec.select(F.col("term").alias("o"), F.col("clusters").alias("c_o"))
    empty = F.array().cast(EMPTY_INTS)
    with_s = triples.join(subj, "s", "left")
    is_type = F.col("p") == F.lit(RDF_TYPE)
    literal = ~is_type & is_literal("o")
    # The object of a type triple is a class: a few very hot keys (a third of
    # all rows may name one class).  Their lookup table holds only classes
    # that are themselves typed, one row per class, which adaptive execution
    # broadcasts when it is small; links keep the general join, whose hub
    # objects adaptive execution splits.
    class_terms = triples.where(is_type).select(F.col("o").alias("term")).distinct()
    obj_classes = obj.join(class_terms.withColumnRenamed("term", "o"), "o", "left_semi")
    with_o = (
        with_s.where(is_type).join(obj_classes, "o", "left")
        .unionByName(with_s.where(~is_type & ~literal).join(obj, "o", "left"))
        .unionByName(with_s.where(literal).withColumn("c_o", F.lit(None).cast(EMPTY_INTS)))
    )
    placed = (
        with_o
        .select(
            "s", "p", "o",
            F.array_union(F.coalesce("c_s", empty), F.coalesce("c_o", empty)).alias("cs"),
        )
        .withColumn("cs", F.when(F.size("cs") == 0, F.array(F.lit(k).cast("int"))).otherwise(F.col("cs")))
    )
    return placed.select(
        "s", "p", "o", F.explode("cs").alias("cluster"), F.array_min("cs").alias("_first")
    ).select("s", "p", "o", "cluster", (F.col("cluster") == F.col("_first")).alias("is_primary"))


def cluster_sizes(placed: DataFrame) -> DataFrame:
    """Placed rows per cluster, replicas included."""
    return placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_triples"))


def slice_sizes(placed: DataFrame) -> DataFrame:
    """Placed rows per cluster and predicate."""
    return placed.groupBy("cluster", "p").agg(F.count(F.lit(1)).alias("n_triples"))


def entity_predicate_index(placed: DataFrame, triples: DataFrame) -> DataFrame:
    """``(cluster, term, role, p)`` for typed terms and classes of the placed rows.

    Rows are dealt out by term once.  Repeated ones are dropped where they arrive,
    before they are looked up, so a hub that many links name takes no more memory
    than other terms.
    """
    tasks = tasks_for(placed)
    types = entity_type_index(triples)
    qualifying = types.select("term").unionByName(types.select(F.col("class").alias("term")).distinct())
    is_type = F.col("p") == F.lit(RDF_TYPE)
    subjects = placed.select("cluster", F.col("s").alias("term"), F.lit("s").alias("role"), "p")
    # Objects of type triples are classes and qualify without a lookup; this
    # keeps the hottest keys (big classes) out of the join.
    class_objects = placed.where(is_type).select("cluster", F.col("o").alias("term"), F.lit("o").alias("role"), "p")
    other_objects = placed.where(~is_type).select("cluster", F.col("o").alias("term"), F.lit("o").alias("role"), "p")
    listed = subjects.unionByName(other_objects).repartition(tasks, "term").distinct()
    looked_up = listed.join(qualifying.repartition(tasks, "term").distinct(), "term")
    return looked_up.select("cluster", "term", "role", "p").unionByName(class_objects.distinct())


def _smallest(candidates: DataFrame, key: str, sizes: DataFrame) -> DataFrame:
    """Per ``key``, the candidate cluster with the fewest placed rows, ties to the lower number."""
    sized = candidates.join(sizes, "cluster", "left").withColumn("n", F.coalesce("n_triples", F.lit(0)))
    return sized.groupBy(key).agg(F.min(F.struct("n", "cluster")).alias("b")).select(
        key, F.col("b.cluster").cast("int").alias("cluster")
    )


def locate_classes(index: DataFrame, sizes: DataFrame) -> DataFrame:
    """For each indexed class, its smallest cluster."""
    pairs = index.select("class", F.col("cluster").cast("int").alias("cluster")).distinct()
    return _smallest(pairs, "class", sizes)


def locate_entities(triples: DataFrame, index: DataFrame, sizes: DataFrame) -> DataFrame:
    """For each typed entity with an indexed class, its smallest candidate cluster."""
    pairs = index.select("class", F.col("cluster").cast("int").alias("cluster")).distinct()
    cands = entity_type_index(triples).join(pairs, "class").select("term", "cluster")
    return _smallest(cands, "term", sizes)


def audit_layout(triples: DataFrame, placed: DataFrame) -> DataFrame:
    """One row: triples, placed rows, missing, extra, bad primaries, replication factor."""
    keys = ["s", "p", "o"]
    placed_triples = placed.groupBy(*keys).agg(F.count_if(F.col("is_primary")).alias("n_primary"))
    n_triples = triples.agg(F.count(F.lit(1)).alias("n_triples"))
    n_placed = placed.agg(F.count(F.lit(1)).alias("n_placed"))
    both = triples.select(*keys, F.lit(True).alias("in_t")).join(placed_triples, keys, "full_outer")
    checks = both.agg(
        F.count_if(F.col("n_primary").isNull()).alias("n_missing"),
        F.count_if(F.col("in_t").isNull()).alias("n_extra"),
        F.count_if(F.coalesce("n_primary", F.lit(0)) != 1).alias("n_bad_primary"),
    )
    out = n_triples.crossJoin(n_placed).crossJoin(checks)
    return out.select(
        F.col("n_triples").cast("bigint"), F.col("n_placed").cast("bigint"), F.col("n_missing").cast("bigint"),
        F.col("n_extra").cast("bigint"), F.col("n_bad_primary").cast("bigint"),
        F.when(F.col("n_triples") == 0, F.lit(0.0))
        .otherwise(F.col("n_placed") / F.col("n_triples")).alias("replication_factor"),
    )


def route_patterns(patterns: DataFrame, triples: DataFrame, index: DataFrame, sizes: DataFrame) -> DataFrame:
    """Routing plan: for each pattern, the cluster to read (or null) and its predicate.

    ``patterns`` has ``(query_id, pattern_no, s, p, o)``.  Anchors are
    constant non-literal subjects and objects (through the entity locator)
    and classes given to the pattern's variables by ``(?v rdf:type C)``
    patterns of the same query (through the class locator); the anchor
    cluster with the fewest placed rows wins, ties to the lower number.
    Returns ``(query_id, pattern_no, cluster, p, p_key)``; ``p`` and its
    storage key are null for a variable predicate.
    """
    consts = patterns.select("query_id", "pattern_no", F.explode(F.array("s", "o")).alias("term")).where(
        ~is_variable("term") & ~is_literal("term")
    )
    # Only the entities named by the patterns need locating: narrow the type
    # triples to them where they are read, before grouping.
    named = F.broadcast(consts.select(F.col("term").alias("s")).distinct())
    ents = locate_entities(triples.join(named, "s", "left_semi"), index, sizes)
    classes = locate_classes(index, sizes)
    by_entity = consts.join(ents, "term").select("query_id", "pattern_no", "cluster")
    typed = patterns.where((F.col("p") == F.lit(RDF_TYPE)) & is_variable("s") & ~is_variable("o")).select(
        "query_id", F.col("s").alias("var"), F.col("o").alias("class")
    )
    pat_vars = patterns.select("query_id", "pattern_no", F.explode(F.array("s", "o")).alias("var")).where(
        is_variable("var")
    )
    by_class = pat_vars.join(typed, ["query_id", "var"]).join(classes, "class").select(
        "query_id", "pattern_no", "cluster"
    )
    anchors = by_entity.unionByName(by_class).join(sizes, "cluster", "left").withColumn(
        "n", F.coalesce("n_triples", F.lit(0))
    )
    best = anchors.groupBy("query_id", "pattern_no").agg(F.min(F.struct("n", "cluster")).alias("b")).select(
        "query_id", "pattern_no", F.col("b.cluster").cast("int").alias("cluster")
    )
    return patterns.join(best, ["query_id", "pattern_no"], "left").select(
        "query_id", F.col("pattern_no").cast("int").alias("pattern_no"), "cluster",
        F.when(~is_variable("p"), F.col("p")).alias("p"),
        F.when(~is_variable("p"), predicate_key("p")).alias("p_key"),
    )
