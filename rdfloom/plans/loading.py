"""Loading jobs: raw lines to triple sets, quarantine, load report, term views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.functions.terms import (
    predicate_key,
    simple_predicate_name,
    strip_brackets as strip_term,
    triple_digest,
    triple_kind,
)
from rdfloom.plans.inputs import TRIPLES_SQL, instance_triples, quarantine, schema_triples, table, table_path
from rdfloom.sources.ntriples import REJECTED, SKIPPED, VALID, parse_lines


def load_instance_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every instance line of every file and delivery into the distinct triple set.

    Writes the triple set and the quarantine of rejected lines once; later
    calls read the saved tables.
    """
    return instance_triples(spark, data_dir)


LOAD_INSTANCE_TRIPLES_SQL = TRIPLES_SQL + "SELECT s, p, o FROM T"


def rejected_triple_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are neither blank, comments nor valid triples, with provenance."""
    return quarantine(spark, data_dir).select("file", "line_no", "ingested_at", "line")


REJECTED_TRIPLE_LINES_SQL = TRIPLES_SQL + """
SELECT file, line_no, ingested_at, any_value(line) AS line
FROM parsed_lines WHERE status = 'rejected'
GROUP BY file, line_no, ingested_at"""


def import_text(spark: SparkSession, instances: str, ontology: str, data_dir: str) -> None:
    """Make a new dataset folder from N-Triples text files, compressed or not.

    ``instances`` and ``ontology`` are files, folders or patterns.  A file's
    modification time counts as its delivery.  Line numbers rise within a file
    but may leave gaps.
    """
    number = F.monotonically_increasing_id().alias("line_no")
    changed = F.col("_metadata.file_modification_time")
    spark.read.text(instances).select(
        F.col("_metadata.file_path").alias("file"), number, F.col("value").alias("line"),
        changed.alias("file_time"), changed.alias("ingested_at")).write.parquet(table_path(data_dir, "nt_lines"))
    spark.read.text(ontology).select(number, F.col("value").alias("line")).write.parquet(table_path(data_dir, "schema_lines"))


def load_schema_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ontology lines into its distinct triples, with the instance line rules."""
    return schema_triples(spark, data_dir)


LOAD_SCHEMA_TRIPLES_SQL = TRIPLES_SQL + "SELECT s, p, o FROM S"


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file delivery: rows, skipped, rejected and valid lines, and distinct triples."""
    parsed = parse_lines(table(spark, data_dir, "nt_lines"))
    st = F.col("status")
    return parsed.groupBy("file", "ingested_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(st == SKIPPED).alias("n_skipped"),
        F.count_if(st == REJECTED).alias("n_rejected"),
        F.count_if(st == VALID).alias("n_valid"),
        F.countDistinct(triple_digest()).alias("n_triples"),
    )


LOAD_REPORT_SQL = TRIPLES_SQL + """
SELECT file, ingested_at, count(*) AS n_rows,
       count(*) FILTER (WHERE status = 'skipped') AS n_skipped,
       count(*) FILTER (WHERE status = 'rejected') AS n_rejected,
       count(*) FILTER (WHERE status = 'valid') AS n_valid,
       count(DISTINCT CASE WHEN status = 'valid' THEN (s, p, o) END) AS n_triples
FROM parsed_lines GROUP BY file, ingested_at"""


def classify_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each triple tagged ``type``, ``literal`` or ``link`` (tested in that order)."""
    return instance_triples(spark, data_dir).select("s", "p", "o", triple_kind().alias("kind"))


CLASSIFY_TRIPLES_SQL = TRIPLES_SQL + """
SELECT s, p, o,
  CASE WHEN p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' THEN 'type'
       WHEN starts_with(o, '"') THEN 'literal' ELSE 'link' END AS kind
FROM T"""


def strip_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples with IRIs shown without angle brackets; literals untouched."""
    return instance_triples(spark, data_dir).select(
        strip_term("s").alias("s"), strip_term("p").alias("p"), strip_term("o").alias("o")
    )


def _strip_sql(x: str) -> str:
    return f"CASE WHEN starts_with({x}, '<') AND ends_with({x}, '>') THEN {x}[2:-2] ELSE {x} END"


STRIP_BRACKETS_SQL = TRIPLES_SQL + f"""
SELECT {_strip_sql('s')} AS s, {_strip_sql('p')} AS p, {_strip_sql('o')} AS o FROM T"""

# Noise filter used before partitioning: owl:sameAs-style links, terms of an
# external registry, and over-long predicates.
DROP_PREDICATES = ["sameAs"]
DROP_TERMS = ["registry.example.net"]
MAX_PREDICATE_LEN = 150


def filter_noise(triples: DataFrame, drop_predicates=DROP_PREDICATES, drop_terms=DROP_TERMS,
                 max_predicate_len: int = MAX_PREDICATE_LEN) -> DataFrame:
    """Drop triples by predicate substring, term substring and predicate length."""
    keep = F.length("p") < max_predicate_len
    for sub in drop_predicates:
        keep = keep & ~F.col("p").contains(sub)
    for sub in drop_terms:
        keep = keep & ~F.col("s").contains(sub) & ~F.col("o").contains(sub)
    return triples.where(keep)


def filter_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples kept after the noise filter."""
    return filter_noise(instance_triples(spark, data_dir))


FILTER_TRIPLES_SQL = TRIPLES_SQL + """
SELECT s, p, o FROM T
WHERE NOT contains(p, 'sameAs')
  AND NOT contains(s, 'registry.example.net') AND NOT contains(o, 'registry.example.net')
  AND length(p) < 150"""


def predicate_storage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct predicate with its collision-free, path-safe storage key."""
    return instance_triples(spark, data_dir).select("p").distinct().select("p", predicate_key("p").alias("p_key"))


def predicate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple storage names shared by two or more distinct predicates."""
    preds = instance_triples(spark, data_dir).select("p").distinct()
    return (
        preds.groupBy(simple_predicate_name("p").alias("slug"))
        .agg(F.sort_array(F.collect_set("p")).alias("predicates"), F.count(F.lit(1)).alias("n_predicates"))
        .where(F.col("n_predicates") >= 2)
    )


PREDICATE_KEY_COLLISIONS_SQL = TRIPLES_SQL + """
SELECT slug, list_sort(list(p)) AS predicates, count(*) AS n_predicates
FROM (SELECT DISTINCT p, lower(regexp_replace(p, '[^A-Za-z0-9]', '_', 'g')) AS slug FROM T)
GROUP BY slug HAVING count(*) >= 2"""
