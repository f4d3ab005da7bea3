"""Layout jobs: place triples by a class index, write and read the layout, route
and answer workload queries from it.

The class index here is the hand-written ``manual_class_index`` table; the
partitioning job (``plans.partitioning``) builds the same layout from an
index it computes.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.functions.terms import is_literal, is_variable, predicate_key
from rdfloom.operators import layout as lay
from rdfloom.operators.matching import variables_of
from rdfloom.plans.inputs import TRIPLES_SQL, instance_triples, table, work_dir
from rdfloom.plans.patterns import expanded_patterns, workload
from rdfloom.plans.workload import BINDINGS_SCHEMA, plan_all, query_bindings, query_count, solution_counts, union_all
from rdfloom.sources.layout import read_layout, scan_layout, slice_of, write_layout
from rdfloom.sources.store import completed_attempt, run_stage, saved_parquet
from rdfloom.sources.tables import export_csv

INDEX_TABLE = "manual_class_index"


def index_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(class, cluster)`` pairs of the hand-written class index."""
    return table(spark, data_dir, INDEX_TABLE).select("class", F.col("cluster").cast("int").alias("cluster")).distinct()


def _k(spark: SparkSession, data_dir: str) -> int:
    return lay.class_index(index_pairs(spark, data_dir))[1]


def class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each indexed class with its ascending cluster list and the cluster count ``k``."""
    return lay.class_index(index_pairs(spark, data_dir))[0]


CLASS_INDEX_SQL = """
SELECT class, list_sort(list(DISTINCT cluster)) AS clusters,
       (SELECT max(cluster) + 1 FROM manual_class_index)::INT AS k
FROM manual_class_index GROUP BY class"""


def placed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed rows computed from the triple set and the class index."""
    triples = instance_triples(spark, data_dir)
    return lay.place_triples(triples, index_pairs(spark, data_dir), _k(spark, data_dir))


def place_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each triple copied to the clusters of its endpoints' classes; residual for the rest."""
    return placed_rows(spark, data_dir)


def placement_sql(source: str) -> str:
    """SQL views placing the triples of view ``source`` by ``manual_class_index``.

    Defines ``TY`` (entity classes), ``EC`` (entity clusters), ``C`` (copies
    by class) and ``ALLC`` (all copies, residual included), then selects the
    placed rows.
    """
    return f""", TY AS (SELECT DISTINCT s AS term, o AS class FROM {source}
  WHERE p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'),
EC AS (SELECT DISTINCT term, cluster FROM TY JOIN manual_class_index USING (class)),
C AS (SELECT s, p, o, cluster FROM {source} JOIN EC ON EC.term = {source}.s
      UNION SELECT s, p, o, cluster FROM {source} JOIN EC ON EC.term = {source}.o),
ALLC AS (SELECT * FROM C UNION ALL
         SELECT s, p, o, (SELECT max(cluster) + 1 FROM manual_class_index) FROM {source}
         WHERE (s, p, o) NOT IN (SELECT (s, p, o) FROM C))
SELECT s, p, o, cluster::INT AS cluster, cluster = min(cluster) OVER (PARTITION BY s, p, o) AS is_primary FROM ALLC"""


PLACE_TRIPLES_SQL = TRIPLES_SQL + placement_sql("T")


def layout_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the written layout for the hand-written index (written on first use)."""
    base = work_dir(spark, data_dir, "nt_lines", INDEX_TABLE) + "/layout"
    return run_stage(spark, base, lambda folder: write_layout(placed_rows(spark, data_dir), folder, triples=instance_triples(spark, data_dir)))


def layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_layout(spark, layout_path(spark, data_dir))


def write_layout_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The placed rows written as folders by cluster and predicate key, then read back."""
    return layout(spark, data_dir).select("s", "p", "o", "cluster", "is_primary")


WRITE_LAYOUT_ROUNDTRIP_SQL = PLACE_TRIPLES_SQL


# The slice read by ``scan_layout_slice``.
SLICE_CLUSTER = 0
SLICE_PREDICATE = "<http://kb.campus.example/ont#enrolledIn>"


def scan_layout_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject and object of the placed rows of one cluster and one predicate."""
    return scan_layout(spark, layout_path(spark, data_dir), SLICE_CLUSTER, SLICE_PREDICATE).select("s", "o")


SCAN_LAYOUT_SLICE_SQL = PLACE_TRIPLES_SQL.replace(
    "SELECT s, p, o, cluster::INT AS cluster, cluster = min(cluster) OVER (PARTITION BY s, p, o) AS is_primary FROM ALLC",
    f"SELECT s, o FROM ALLC WHERE cluster = {SLICE_CLUSTER} AND p = '{SLICE_PREDICATE}'",
)


def sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved placed rows per cluster of the written layout."""
    base = work_dir(spark, data_dir, "nt_lines", INDEX_TABLE) + "/cluster_sizes"
    return saved_parquet(spark, base, lambda: lay.cluster_sizes(layout(spark, data_dir)).coalesce(1))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed rows per cluster, replicas included."""
    return sizes(spark, data_dir).select("cluster", F.col("n_triples").cast("bigint"))


CLUSTER_SIZES_SQL = PLACE_TRIPLES_SQL.replace(
    "SELECT s, p, o, cluster::INT AS cluster, cluster = min(cluster) OVER (PARTITION BY s, p, o) AS is_primary FROM ALLC",
    "SELECT cluster::INT AS cluster, count(*) AS n_triples FROM ALLC GROUP BY cluster",
)


def slice_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed rows per cluster and predicate."""
    return lay.slice_sizes(layout(spark, data_dir))


SLICE_SIZES_SQL = PLACE_TRIPLES_SQL.replace(
    "SELECT s, p, o, cluster::INT AS cluster, cluster = min(cluster) OVER (PARTITION BY s, p, o) AS is_primary FROM ALLC",
    "SELECT cluster::INT AS cluster, p, count(*) AS n_triples FROM ALLC GROUP BY cluster, p",
)


def entity_predicate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster and typed entity or class, its predicates as subject and as object."""
    return lay.entity_predicate_index(layout(spark, data_dir), instance_triples(spark, data_dir))


def locate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each indexed class with its smallest cluster."""
    return lay.locate_classes(index_pairs(spark, data_dir), sizes(spark, data_dir))


def locate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed entity with the smallest cluster holding all of its triples."""
    return lay.locate_entities(instance_triples(spark, data_dir), index_pairs(spark, data_dir), sizes(spark, data_dir))


def audit_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, extra and badly marked triples of the written layout, and its replication."""
    return lay.audit_layout(instance_triples(spark, data_dir), layout(spark, data_dir))


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing plan of the workload over the layout of the hand-written index."""
    pats = expanded_patterns(spark, data_dir).select("query_id", "pattern_no", "s", "p", "o")
    return lay.route_patterns(pats, instance_triples(spark, data_dir), index_pairs(spark, data_dir), sizes(spark, data_dir))


def translate_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every pattern of every workload query to its cluster slice; saves one plan per query."""
    base = work_dir(spark, data_dir, "nt_lines", INDEX_TABLE, "bgp_patterns", "prefixes") + "/routing"

    def write(folder: str) -> None:
        routes(spark, data_dir).write.partitionBy("query_id").parquet(folder)

    return routing_plan(spark, run_stage(spark, base, write)).select("query_id", "pattern_no", "cluster", "p")


def routing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The saved routing plan, with the storage key of each constant predicate."""
    schema = "pattern_no int, cluster int, p string, p_key string, query_id string"
    return spark.read.schema(schema).parquet(folder).select("query_id", "pattern_no", "cluster", "p", "p_key")


def _routing_folder(spark: SparkSession, data_dir: str) -> str:
    """Folder of the saved routing plan, written first if needed."""
    translate_queries(spark, data_dir)
    return completed_attempt(spark, work_dir(spark, data_dir, "nt_lines", INDEX_TABLE, "bgp_patterns", "prefixes") + "/routing")


def prune_variable_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For patterns with a variable predicate, the predicates whose slices can hold a match.

    The entity-predicate index lists what a typed entity or a class has as
    subject and as object, so such a pattern need not read its whole cluster.
    A null predicate stands for all: the pattern names no term, or one that the
    index doesn't cover.
    """
    base = work_dir(spark, data_dir, "nt_lines", INDEX_TABLE) + "/entity_predicate_index"
    index = saved_parquet(spark, base, lambda: entity_predicate_index(spark, data_dir))
    patterns = expanded_patterns(spark, data_dir).where(is_variable("p")).select("query_id", F.col("pattern_no").cast("int"), "s", "o")
    named = F.when(~is_variable("s"), F.struct(F.col("s").alias("term"), F.lit("s").alias("role"))).when(
        ~is_variable("o") & ~is_literal("o"), F.struct(F.col("o").alias("term"), F.lit("o").alias("role")))
    # Patterns and their terms are few next to the index, so they go to where its rows are.
    plan = F.broadcast(translate_queries(spark, data_dir).drop("p"))
    asked = patterns.join(plan, ["query_id", "pattern_no"]).select("query_id", "pattern_no", "cluster", named.alias("x")).select("*", "x.term", "x.role").drop("x")
    listed = index.join(F.broadcast(asked.select("term").distinct()), "term", "left_semi")
    known = listed.select("term").distinct().withColumn("known", F.lit(True))
    places = listed.select("term", "role", "p", F.col("cluster").alias("at"))
    found = F.broadcast(asked).join(places, ["term", "role"]).where(F.col("cluster").isNull() | (F.col("cluster") == F.col("at")))
    rest = asked.join(F.broadcast(known), "term", "left").where("known is null").withColumn("p", F.lit(None).cast("string"))
    columns = ["query_id", "pattern_no", "cluster", "p"]
    return found.select(*columns).distinct().unionByName(rest.select(*columns))


def routed_scans(spark: SparkSession, data_dir: str, path: str) -> dict[str, list[DataFrame]]:
    """Per query, one scan per pattern reading only its routed slice.

    The routing plan is a handful of numbers per query, read to the driver to
    build scans whose folder filters Spark can prune on.
    """
    base = read_layout(spark, path)
    possible: dict[tuple[str, int], list[str | None]] = {}
    for r in prune_variable_predicates(spark, data_dir).select("query_id", "pattern_no", F.when(F.col("p").isNotNull(), predicate_key("p")).alias("p_key")).collect():
        possible.setdefault((r.query_id, r.pattern_no), []).append(r.p_key)
    scans: dict[str, list[DataFrame]] = {}
    for r in sorted(routing_plan(spark, _routing_folder(spark, data_dir)).collect(), key=lambda r: (r.query_id, r.pattern_no)):
        part = slice_of(base, r.cluster, r.p, key=r.p_key)
        if r.p is None and None not in (keys := possible.get((r.query_id, r.pattern_no), [])):
            part = part.where(F.col("p_key").isin(keys))
        scans.setdefault(r.query_id, []).append(part.select("s", "p", "o"))
    return scans


def layout_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workload answers from the written layout, each pattern reading its routed slice."""
    path = layout_path(spark, data_dir)
    scans = routed_scans(spark, data_dir, path)
    frames = plan_all(lambda q: query_bindings(None, q, scans=scans[q.query_id]), workload(spark, data_dir))
    return union_all(frames, spark, BINDINGS_SCHEMA)


def match_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every workload query answered from the routed slices of the written layout."""
    return layout_answers(spark, data_dir)


def run_query_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm run of the workload over the layout: solutions per query, appended to a run log."""
    path = layout_path(spark, data_dir)
    scans = routed_scans(spark, data_dir, path)
    frames = plan_all(lambda q: query_count(None, q, scans=scans[q.query_id]), workload(spark, data_dir))
    counts = union_all(frames, spark, "query_id string, n bigint")
    result = solution_counts(spark, data_dir, counts).checkpoint(eager=True)
    log = work_dir(spark, data_dir, "nt_lines", INDEX_TABLE, "bgp_patterns", "prefixes") + "/workload_runs"
    run_at = datetime.now(timezone.utc).replace(tzinfo=None)
    result.withColumn("run_at", F.lit(run_at)).coalesce(1).write.mode("append").parquet(log)
    return result


def cold_query_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workload query answered from the layout and exported as its own CSV folder."""
    base = work_dir(spark, data_dir, "nt_lines", INDEX_TABLE, "bgp_patterns", "prefixes") + "/exports"
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    # All queries run once; the files and the result are made from their saved answers.
    saved = f"{base}/{stamp}/answers"
    layout_answers(spark, data_dir).write.parquet(saved)
    answers = spark.read.schema(BINDINGS_SCHEMA).parquet(saved)
    for q in workload(spark, data_dir):
        known = variables_of(q.patterns)
        variables = known if q.select is None else [v for v in q.select if v in known]
        rows = answers.where(F.col("query_id") == q.query_id)
        export_csv(rows.select(F.lit(True).alias("_"), *[F.col("bindings")[v].alias(f"v{i}") for i, v in enumerate(variables)]), variables, f"{base}/{stamp}/{q.query_id}")
    return answers


_PLACED_FINAL = (
    "SELECT s, p, o, cluster::INT AS cluster, cluster = min(cluster) OVER (PARTITION BY s, p, o) AS is_primary FROM ALLC"
)

ENTITY_PREDICATE_INDEX_SQL = PLACE_TRIPLES_SQL.replace(_PLACED_FINAL, """
SELECT DISTINCT cluster::INT AS cluster, term, role, p FROM (
  SELECT cluster, s AS term, 's' AS role, p FROM ALLC UNION ALL SELECT cluster, o, 'o', p FROM ALLC)
WHERE term IN (SELECT term FROM TY UNION SELECT class FROM TY)""")

LOCATE_CLASSES_SQL = PLACE_TRIPLES_SQL.replace(_PLACED_FINAL, """,
SZ AS (SELECT cluster, count(*) AS n FROM ALLC GROUP BY cluster)
SELECT class, cluster::INT AS cluster FROM (
  SELECT m.class, m.cluster,
         row_number() OVER (PARTITION BY m.class ORDER BY coalesce(SZ.n, 0), m.cluster) AS rn
  FROM (SELECT DISTINCT class, cluster FROM manual_class_index) m LEFT JOIN SZ USING (cluster))
WHERE rn = 1""")

LOCATE_ENTITIES_SQL = PLACE_TRIPLES_SQL.replace(_PLACED_FINAL, """,
SZ AS (SELECT cluster, count(*) AS n FROM ALLC GROUP BY cluster)
SELECT term, cluster::INT AS cluster FROM (
  SELECT c.term, c.cluster,
         row_number() OVER (PARTITION BY c.term ORDER BY coalesce(SZ.n, 0), c.cluster) AS rn
  FROM (SELECT DISTINCT term, cluster FROM TY JOIN manual_class_index USING (class)) c LEFT JOIN SZ USING (cluster))
WHERE rn = 1""")


def layout_pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each routed workload pattern reads from the layout, against the whole triple set.

    ``n_slice_rows`` is the size of the slice the routing plan sends the
    pattern to (its cluster, or the primary copies of all clusters, narrowed
    to its predicate when constant); ``n_whole_rows`` is what a scan of the
    whole triple set for that predicate (or everything) would read.  Computed
    from per-slice counts of the layout, never from the rows themselves.
    """
    placed = layout(spark, data_dir)
    slices = placed.groupBy("cluster", "p").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_primary").alias("n_primary")
    )
    per_cluster = slices.groupBy("cluster").agg(F.sum("n").alias("n_cluster"))
    primary_per_p = slices.groupBy("p").agg(F.sum("n_primary").alias("n_primary_p"))
    all_primary = slices.agg(F.sum("n_primary").alias("n_all_primary"))
    triples = instance_triples(spark, data_dir)
    per_p = triples.groupBy("p").agg(F.count(F.lit(1)).alias("n_p"))
    total = triples.agg(F.count(F.lit(1)).alias("n_all"))
    plan = translate_queries(spark, data_dir)
    joined = (
        plan.join(slices.select("cluster", "p", "n"), ["cluster", "p"], "left")
        .join(per_cluster, "cluster", "left")
        .join(primary_per_p, "p", "left")
        .join(per_p, "p", "left")
        .crossJoin(F.broadcast(all_primary))
        .crossJoin(F.broadcast(total))
    )
    has_c, has_p = F.col("cluster").isNotNull(), F.col("p").isNotNull()
    n_slice = (
        F.when(has_c & has_p, F.col("n"))
        .when(has_c, F.col("n_cluster"))
        .when(has_p, F.col("n_primary_p"))
        .otherwise(F.col("n_all_primary"))
    )
    n_whole = F.when(has_p, F.col("n_p")).otherwise(F.col("n_all"))
    return joined.select(
        "query_id", "pattern_no", "cluster", "p",
        F.coalesce(n_slice, F.lit(0)).cast("bigint").alias("n_slice_rows"),
        F.coalesce(n_whole, F.lit(0)).cast("bigint").alias("n_whole_rows"),
    )
