"""Centrality jobs: breadth-first search and betweenness on the schema and instance graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.functions.terms import RDF_TYPE
from rdfloom.operators import centrality, graph
from rdfloom.plans.inputs import instance_triples, schema_triples
from rdfloom.plans.queries import HUB_INSTITUTE, ont

# Number of sources sampled by the approximate instance betweenness.
APPROX_SOURCES = 32
APPROX_SEED = 7


def faculty_sources(triples: DataFrame, institute: str = HUB_INSTITUTE) -> DataFrame:
    """Faculties that are part of ``institute``: ``(source)``."""
    faculties = triples.where((F.col("p") == F.lit(RDF_TYPE)) & (F.col("o") == F.lit(ont("Faculty")))).select("s")
    parts = triples.where((F.col("p") == F.lit(ont("partOf"))) & (F.col("o") == F.lit(institute))).select("s")
    return faculties.join(parts, "s", "left_semi").select(F.col("s").alias("source"))


def link_graph_vertices(triples: DataFrame) -> DataFrame:
    """Vertices of the undirected link graph: every endpoint of a link."""
    lk = graph.links(triples)
    return lk.select(F.col("src").alias("term")).union(lk.select(F.col("dst").alias("term"))).distinct()


def bfs_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hop distance, path counts and predecessors from each faculty of the hub institute."""
    triples = instance_triples(spark, data_dir)
    return centrality.bfs(graph.links(triples), faculty_sources(triples))


def schema_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized betweenness of every schema vertex over the undirected ontology graph."""
    schema = schema_triples(spark, data_dir)
    return centrality.betweenness(graph.schema_edges(schema), graph.schema_vertices(schema))


def instance_betweenness_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Betweenness of instance vertices over shortest paths starting at the faculty sources."""
    triples = instance_triples(spark, data_dir)
    return centrality.betweenness(graph.links(triples), link_graph_vertices(triples), faculty_sources(triples))


def approx_instance_betweenness(spark: SparkSession, data_dir: str, n_sources: int = APPROX_SOURCES,
                                seed: int = APPROX_SEED) -> DataFrame:
    """Betweenness of every instance vertex estimated from a random sample of sources.

    About ``n_sources`` vertices are drawn (a Bernoulli sample, no global sort)
    and the sum of their dependencies is scaled by ``n / sampled``.
    """
    triples = instance_triples(spark, data_dir)
    verts = link_graph_vertices(triples)
    n = verts.count()
    if n == 0:
        return verts.select("term", F.lit(0.0).alias("betweenness"))
    fraction = min(1.0, n_sources / n)
    sample = verts.sample(withReplacement=False, fraction=fraction, seed=seed).select(F.col("term").alias("source"))
    sample = sample.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else sample
    k = sample.count()
    scale = (n / k) if k else 0.0
    return centrality.betweenness(graph.links(triples), verts, sample, scale=scale)
