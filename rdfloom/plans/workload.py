"""Answer the query workload over the whole triple set."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.operators.matching import bindings_column, match
from rdfloom.plans.inputs import instance_triples
from rdfloom.plans.patterns import Query, workload, workload_rows

BINDINGS_SCHEMA = "query_id string, bindings map<string,string>"
# Query plans built at the same time.  Building a plan is many small calls
# into the JVM; the queries of a workload are independent, so their plans are
# built concurrently.  Execution is unaffected: the union runs as one job.
PLAN_THREADS = 8


def plan_all(build: Callable, items: Iterable) -> list[DataFrame]:
    """``[build(item) for item in items]``, built by several threads."""
    items = list(items)
    if len(items) <= 1:
        return [build(i) for i in items]
    with ThreadPoolExecutor(max_workers=PLAN_THREADS) as pool:
        return list(pool.map(build, items))


def query_bindings(triples: DataFrame, query: Query, scans=None) -> DataFrame:
    """Solutions of one query as ``(query_id, bindings)`` rows."""
    df, variables = match(triples, query.patterns, query.select, scans=scans)
    return df.select(F.lit(query.query_id).alias("query_id"), bindings_column(variables).alias("bindings"))


def union_all(frames: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.union(b), frames)


def query_count(triples: DataFrame | None, query: Query, scans=None) -> DataFrame:
    """``(query_id, n)``: the number of solution rows of one query."""
    df, _ = match(triples, query.patterns, query.select, scans=scans)
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(query.query_id).alias("query_id"), "n")


def match_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every workload query answered over the whole triple set, one row per solution."""
    triples = instance_triples(spark, data_dir)
    frames = plan_all(lambda q: query_bindings(triples, q), workload(spark, data_dir))
    return union_all(frames, spark, BINDINGS_SCHEMA)


def solution_counts(spark: SparkSession, data_dir: str, counts: DataFrame) -> DataFrame:
    """``(query_id, n)`` counts extended to every workload query, 0 where missing."""
    ids = workload_rows(spark, data_dir).select("query_id").distinct()
    return ids.join(counts, "query_id", "left").select(
        "query_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_solutions")
    )


def count_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of solutions of each workload query (repeats from projection included)."""
    triples = instance_triples(spark, data_dir)
    frames = plan_all(lambda q: query_count(triples, q), workload(spark, data_dir))
    return solution_counts(spark, data_dir, union_all(frames, spark, "query_id string, n bigint"))
