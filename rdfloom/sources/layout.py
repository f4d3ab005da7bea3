"""The cluster layout on storage: Parquet folders by cluster, then predicate key.

    <root>/cluster=<n>/p_key=<key>/part-*.parquet      columns s, p, o, is_primary

The predicate stays a column, so predicates whose keys would collide in a
simpler naming scheme stay apart, and a long predicate survives unchanged.
Reading one slice is a filter on ``cluster`` and ``p_key`` that Spark turns
into partition pruning: only that folder is listed and read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.functions.terms import predicate_key

LAYOUT_SCHEMA = "s string, p string, o string, is_primary boolean, cluster int, p_key string"


# The most frequent predicates get their storage key once, not in each of their rows.
COMMON_PREDICATES = 10_000


def with_keys(placed: DataFrame, triples: DataFrame | None = None) -> DataFrame:
    """The placed rows with ``p_key``, the storage key of their predicate.

    A key takes longer to work out than the rest of a row.  With ``triples``, a
    table that shows which predicates are frequent, theirs are looked up; other
    predicates' keys are worked out in their rows.
    """
    if triples is None:
        return placed.withColumn("p_key", predicate_key("p"))
    common = triples.groupBy("p").count().orderBy(F.desc("count"), "p").limit(COMMON_PREDICATES)
    keys = common.select("p", predicate_key("p").alias("known_key"))
    return placed.join(F.broadcast(keys), "p", "left").withColumn("p_key", F.coalesce("known_key", predicate_key("p"))).drop("known_key")


def write_layout(placed: DataFrame, path: str, mode: str = "errorifexists", triples: DataFrame | None = None) -> None:
    """Write placed rows ``(s, p, o, cluster, is_primary)`` under ``path``; for ``triples`` see ``with_keys``.

    A rebalance on (cluster, p_key) groups each slice into few files while
    adaptive execution splits oversized slices (``rdf:type`` of a big class)
    over several tasks; rows are sorted by subject inside each file.
    """
    (
        with_keys(placed, triples)
        .hint("rebalance", "cluster", "p_key")
        .sortWithinPartitions("cluster", "p_key", "s", "o")
        .select("s", "p", "o", "is_primary", "cluster", "p_key")
        .write.mode(mode)
        .partitionBy("cluster", "p_key")
        .parquet(path)
    )


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    """The whole layout with its partition columns, typed by ``LAYOUT_SCHEMA``."""
    return spark.read.schema(LAYOUT_SCHEMA).parquet(path)


def slice_of(layout: DataFrame, cluster: int | None = None, predicate: str | None = None,
             primary_only: bool = False, key: str | None = None) -> DataFrame:
    """Rows of one slice of a layout read with ``read_layout``.

    A cluster (or, without one, the primary copies of all clusters),
    optionally narrowed to one predicate.  The filters on ``cluster`` and
    ``p_key`` prune folders; the filter on ``p`` keeps the slice exact.
    Deriving every slice from one layout DataFrame lists the folders once.
    ``key`` is the predicate's storage key when already known.
    """
    df = layout
    if cluster is not None:
        df = df.where(F.col("cluster") == F.lit(cluster))
    if primary_only or cluster is None:
        df = df.where(F.col("is_primary"))
    if predicate is not None:
        key_col = F.lit(key) if key is not None else predicate_key(F.lit(predicate))
        df = df.where((F.col("p_key") == key_col) & (F.col("p") == F.lit(predicate)))
    return df


def scan_layout(spark: SparkSession, path: str, cluster: int | None = None, predicate: str | None = None,
                primary_only: bool = False) -> DataFrame:
    """Rows of one cluster-and-predicate slice of the layout under ``path``."""
    return slice_of(read_layout(spark, path), cluster, predicate, primary_only)
