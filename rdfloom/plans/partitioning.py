"""Profiling and dependency-aware partitioning jobs.

The chain is: class statistics from the instance data, betweenness of the
ontology graph, importance, the k centroids, weighted shortest paths from the
centroids, dependence, the class assignment, and finally the placed layout
with its indexes.  Intermediate tables are saved as stages so that a rerun
skips what is already done.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.operators import centrality, graph, layout as lay, partition as part, stats
from rdfloom.operators.matching import bindings_column, match
from rdfloom.plans.inputs import instance_triples, schema_triples, work_dir
from rdfloom.plans.patterns import expanded_patterns, workload
from rdfloom.plans.workload import plan_all, solution_counts, union_all
from rdfloom.sources.layout import read_layout, slice_of, write_layout
from rdfloom.sources.store import completed_attempt, run_stage, saved_parquet

# Number of clusters that the partitioning jobs build unless told otherwise (plus one residual cluster).
K = 4


def _base(spark: SparkSession, data_dir: str) -> str:
    return work_dir(spark, data_dir, "nt_lines", "schema_lines") + "/partitioning"


def _k_base(spark: SparkSession, data_dir: str, k: int) -> str:
    """Folder of what depends on the number of clusters."""
    return f"{_base(spark, data_dir)}/{k}-clusters"


def _n_schema_vertices(spark: SparkSession, data_dir: str) -> int:
    return graph.schema_vertices(schema_triples(spark, data_dir)).count()


def saved_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_parquet(spark, _base(spark, data_dir) + "/class_pair_cardinality",
                         lambda: stats.class_pair_cardinality(instance_triples(spark, data_dir)))


def saved_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class measures per schema vertex: frequency, load, betweenness, importance (saved)."""

    def build() -> DataFrame:
        triples = instance_triples(spark, data_dir)
        schema = schema_triples(spark, data_dir)
        verts = graph.schema_vertices(schema)
        bc = centrality.betweenness(graph.schema_edges(schema), verts)
        freq = stats.class_frequency(triples)
        imp = part.class_importance(verts, bc, freq)
        load = stats.class_load(triples)
        return imp.join(load, "class", "left").select(
            "class", F.col("frequency").alias("n_entities"), F.coalesce("load", F.lit(0)).cast("bigint").alias("load"),
            "betweenness", "importance",
        ).coalesce(1)

    return saved_parquet(spark, _base(spark, data_dir) + "/class_measures", build)


def profile_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per schema vertex: entity frequency, link load, schema betweenness and importance."""
    saved_cardinality(spark, data_dir)
    return saved_measures(spark, data_dir).select(
        "class", F.col("n_entities").cast("bigint"), F.col("load").cast("bigint"), "betweenness", "importance"
    )


def importance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_measures(spark, data_dir).select(
        "class", "betweenness", F.col("n_entities").alias("frequency"), "importance"
    )


def class_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized schema betweenness plus normalized entity frequency per schema vertex."""
    return importance_table(spark, data_dir).select(
        "class", "betweenness", F.col("frequency").cast("bigint"), "importance"
    )


def top_classes(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """The k most important schema classes: the partition centroids."""
    return part.top_classes(importance_table(spark, data_dir), k)


def cardinality_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of each schema edge from the distinct-object share of its instance links."""
    edges = graph.schema_edges(schema_triples(spark, data_dir))
    return part.closeness(edges, saved_cardinality(spark, data_dir), _n_schema_vertices(spark, data_dir)).select(
        "src", "p", "dst", "closeness"
    )


def weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = schema_triples(spark, data_dir)
    return part.weight_edges(
        graph.schema_edges(schema), saved_cardinality(spark, data_dir), importance_table(spark, data_dir),
        _n_schema_vertices(spark, data_dir),
    )


def weight_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed weights of the two-way schema graph: target importance over closeness."""
    return weighted_edges(spark, data_dir)


def saved_paths(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Weighted shortest paths from the centroids (saved)."""

    def build() -> DataFrame:
        cents = top_classes(spark, data_dir, k).select(F.col("class").alias("source"))
        return part.shortest_paths(weighted_edges(spark, data_dir), cents).coalesce(1)

    return saved_parquet(spark, _k_base(spark, data_dir, k) + "/shortest_paths", build).select(
        F.col("source").alias("centroid"), "node", "dist", F.col("hops").cast("int"), "path"
    )


def shortest_paths(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Least-weight distance, hops and one path from each centroid to each reachable vertex."""
    return saved_paths(spark, data_dir, k)


def dependence_table(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    return part.dependence(saved_paths(spark, data_dir, k), importance_table(spark, data_dir), top_classes(spark, data_dir, k))


def dependence(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Dependence of each non-centroid schema vertex on each centroid."""
    return dependence_table(spark, data_dir, k)


def rank_dependents(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Per centroid, its dependents by falling dependence."""
    return part.rank_dependents(dependence_table(spark, data_dir, k))


def saved_assignment(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Class-to-cluster assignment under the load cap (saved)."""

    def build() -> DataFrame:
        n_triples = instance_triples(spark, data_dir).count()
        cap = n_triples / k * (1 + 1 / k)
        load = saved_measures(spark, data_dir).select("class", "load")
        return part.assign_classes(
            dependence_table(spark, data_dir, k), saved_paths(spark, data_dir, k), top_classes(spark, data_dir, k),
            load, cap, k,
        ).coalesce(1)

    return saved_parquet(spark, _k_base(spark, data_dir, k) + "/class_assignment", build)


def assign_classes(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Schema classes assigned to the k centroid clusters (with replication along paths)."""
    return saved_assignment(spark, data_dir, k).select("class", F.col("cluster").cast("int"))


def partition_graph(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """The whole partitioning job: assignment, placement, layout and indexes.

    Writes the layout (folders by cluster, then predicate key), the class
    index, the entity-type and entity-predicate indexes and the cluster
    sizes, each a stage skipped when already saved.  Returns the placed rows.
    """
    base = _k_base(spark, data_dir, k)
    triples = instance_triples(spark, data_dir)
    index = saved_assignment(spark, data_dir, k)
    saved_parquet(spark, base + "/class_index", lambda: lay.class_index(index)[0].coalesce(1))
    saved_parquet(spark, base + "/entity_type_index", lambda: graph.entity_type_index(triples))
    folder = run_stage(spark, base + "/layout", lambda f: write_layout(lay.place_triples(triples, index, k), f, triples=triples))
    placed = read_layout(spark, folder)
    saved_parquet(spark, base + "/cluster_sizes", lambda: lay.cluster_sizes(placed).coalesce(1))
    saved_parquet(spark, base + "/entity_predicate_index", lambda: lay.entity_predicate_index(placed, triples))
    return placed.select("s", "p", "o", "cluster", "is_primary")


def _routed(spark: SparkSession, data_dir: str, patterns: DataFrame, k: int) -> dict[str, list[DataFrame]]:
    """For each query, the slice of the partitioned layout that each of its patterns needs."""
    partition_graph(spark, data_dir, k)
    base = _k_base(spark, data_dir, k)
    placed = read_layout(spark, completed_attempt(spark, base + "/layout"))
    sizes = spark.read.parquet(completed_attempt(spark, base + "/cluster_sizes"))
    plan = lay.route_patterns(patterns, instance_triples(spark, data_dir), saved_assignment(spark, data_dir, k), sizes)
    scans: dict[str, list[DataFrame]] = {}
    for r in sorted(plan.collect(), key=lambda r: (r.query_id, r.pattern_no)):
        scans.setdefault(r.query_id, []).append(slice_of(placed, r.cluster, r.p, key=r.p_key).select("s", "p", "o"))
    return scans


def ask(spark: SparkSession, data_dir: str, patterns: Sequence[tuple[str, str, str]], select: Sequence[str] | None = None,
        k: int = K) -> DataFrame:
    """Answer triple patterns from the partitioned layout, which is built on first use.

    Each pattern reads only its slice.  Terms are written as in the data, and
    variables start with ``?``.  Returns a ``bindings`` map for each solution.
    """
    rows = spark.createDataFrame([("q", i, *x) for i, x in enumerate(patterns)], "query_id string, pattern_no int, s string, p string, o string")
    df, variables = match(None, patterns, select, scans=_routed(spark, data_dir, rows, k)["q"])
    return df.select(bindings_column(variables).alias("bindings"))


def run_partitioned_workload(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """The workload answered over the layout that ``partition_graph`` builds.

    Patterns are routed with the computed class assignment (instead of a
    hand-written index) and each reads only its routed slice; the result is
    the number of solutions per query, which must not depend on the index.
    """
    patterns = expanded_patterns(spark, data_dir).select("query_id", "pattern_no", "s", "p", "o")
    scans = _routed(spark, data_dir, patterns, k)

    def count(q):
        df, _ = match(None, q.patterns, q.select, scans=scans[q.query_id])
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(q.query_id).alias("query_id"), "n")

    frames = plan_all(count, workload(spark, data_dir))
    return solution_counts(spark, data_dir, union_all(frames, spark, "query_id string, n bigint"))


def assignment_balance(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Per cluster of the computed partitioning: classes, replicated classes, load and triples.

    ``load`` sums the link load of the cluster's classes (the quantity the
    assignment caps); ``n_triples`` counts the rows placed there, replicas
    included; ``n_replicated`` counts classes the cluster shares with another
    cluster.  The residual cluster appears with its triples and no classes.
    """
    partition_graph(spark, data_dir, k)
    assigned = saved_assignment(spark, data_dir, k).select("class", F.col("cluster").cast("int").alias("cluster"))
    copies = assigned.groupBy("class").agg(F.count(F.lit(1)).alias("n_copies"))
    load = saved_measures(spark, data_dir).select("class", "load")
    per_cluster = (
        assigned.join(copies, "class").join(load, "class", "left")
        .groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("n_classes"),
            F.count_if(F.col("n_copies") > 1).alias("n_replicated"),
            F.sum(F.coalesce("load", F.lit(0))).alias("load"),
        )
    )
    sizes = spark.read.parquet(completed_attempt(spark, _k_base(spark, data_dir, k) + "/cluster_sizes"))
    return per_cluster.join(sizes, "cluster", "full_outer").select(
        F.col("cluster").cast("int"),
        F.coalesce("n_classes", F.lit(0)).cast("bigint").alias("n_classes"),
        F.coalesce("n_replicated", F.lit(0)).cast("bigint").alias("n_replicated"),
        F.coalesce("load", F.lit(0)).cast("bigint").alias("load"),
        F.coalesce("n_triples", F.lit(0)).cast("bigint").alias("n_triples"),
    )
