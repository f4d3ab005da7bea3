"""Input tables of a dataset folder and the triple sets derived from them.

A dataset folder holds one Parquet table per input: ``nt_lines`` (instance
data as N-Triples lines with file provenance), ``schema_lines`` (the ontology
as lines), ``bgp_patterns`` (the query workload), ``prefixes`` and
``manual_class_index``.

The instance triple set T is parsed once per input and saved; every job then
reads the saved table, so filters on predicate and object reach the Parquet
reader and skip files (each file holds a narrow range of ``p``, ``o``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.sources.ntriples import LINE_RE, REJECTED, SKIPPED, parse_lines, triples_of
from rdfloom.sources.store import fingerprint, run_stage, saved_parquet, workspace


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def work_dir(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Folder for tables derived from the given inputs of ``data_dir``, as their files are now."""
    digest = fingerprint(spark, *[table_path(data_dir, n) for n in names])
    return f"{workspace(spark)}/{'-'.join(names)}-{digest}"


def table_home(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Folder for tables kept up to date as an input grows (keyed by its location).

    Unlike ``work_dir``, the key does not change when files are added, so an
    incremental job finds its earlier state here.
    """
    digest = hashlib.sha256("\n".join(table_path(data_dir, n) for n in names).encode("utf-8")).hexdigest()[:20]
    return f"{workspace(spark)}/{'-'.join(names)}-at-{digest}"


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected rows, one per (file, line_no, ingested_at); repeated copies once."""
    return (
        parsed.where(F.col("status") == REJECTED)
        .select("file", "line_no", "ingested_at", "line")
        .dropDuplicates(["file", "line_no", "ingested_at"])
    )


# Lines of a large input that one sorting task takes, so that its memory does not grow with the input.
LINES_PER_TASK = 250_000

PROVENANCE = ("file", "line_no", "ingested_at", "line")


def load_outputs(parsed: DataFrame, n_lines: int = 0) -> DataFrame:
    """The triple set and the quarantine as one table with a ``kind`` column.

    Triples (``kind = 'triple'``) keep s, p, o; rejected lines (``kind =
    'rejected'``) keep their provenance.  Repeated rows are reduced where they
    are read, before anything is shuffled, so a triple that many lines repeat
    costs no more than others.  What is left is range-partitioned, so each
    output file covers a narrow range of predicates and objects and a pattern's
    filter skips most files.  A large input (``n_lines``) gets as many ranges as
    it needs; for a small one Spark picks their number.
    """
    rejected = F.col("status") == REJECTED
    rows = parsed.where(F.col("status") != SKIPPED).select(
        F.when(rejected, "rejected").otherwise("triple").alias("kind"), "s", "p", "o",
        *[F.when(rejected, F.col(c)).alias(c) for c in PROVENANCE]).distinct()
    keys = ["kind", "p", "o", "s", "file", "line_no", "ingested_at"]
    ranges = n_lines // LINES_PER_TASK
    large = ranges > parsed.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(*([ranges] if large else []), *keys).dropDuplicates(keys).sortWithinPartitions("kind", "p", "o", "s")


def _load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved output of the instance load (triples and quarantine), written once."""
    base = work_dir(spark, data_dir, "nt_lines")
    lines = table(spark, data_dir, "nt_lines")

    def write(folder: str) -> None:
        load_outputs(parse_lines(lines), lines.count()).write.partitionBy("kind").parquet(folder)

    # An input without lines leaves no file to take the columns from.
    kinds = [(c, "string") for c in ("s", "p", "o")] + [(c, lines.schema[c].dataType.simpleString()) for c in PROVENANCE] + [("kind", "string")]
    return spark.read.schema(", ".join(f"{c} {t}" for c, t in kinds)).parquet(run_stage(spark, base + "/load", write))


def instance_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct instance triples T (columns s, p, o), saved on first use."""
    return _load(spark, data_dir).where(F.col("kind") == "triple").select("s", "p", "o")


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected instance lines with file, line number and arrival time."""
    return _load(spark, data_dir).where(F.col("kind") == "rejected").select("file", "line_no", "ingested_at", "line")


def schema_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct ontology triples S (columns s, p, o), saved on first use."""
    base = work_dir(spark, data_dir, "schema_lines")
    return saved_parquet(
        spark, base + "/schema_triples",
        lambda: triples_of(parse_lines(table(spark, data_dir, "schema_lines"))).coalesce(1),
    )


def _bracket_sql(x: str) -> str:
    return f"CASE WHEN starts_with({x}, 'http') THEN '<' || {x} || '>' ELSE {x} END"


# The N-Triples line rule in RE2 syntax (no possessive quantifiers), for SQL
# engines such as DuckDB; the same grammar as ``sources.ntriples.LINE_RE``.
LINE_RE_RE2 = LINE_RE.replace("*+", "*").replace("++", "+")


def parsed_lines_sql(table_name: str, extra_cols: str) -> str:
    return f"""_clean_{table_name} AS (
  SELECT {extra_cols}, line,
         trim(regexp_replace(line, '\\r\\z', ''), ' ' || chr(9)) AS c
  FROM {table_name}
), _parsed_{table_name} AS (
  SELECT *,
    CASE WHEN c = '' OR starts_with(c, '#') THEN 'skipped'
         WHEN regexp_matches(c, '{LINE_RE_RE2}') THEN 'valid'
         ELSE 'rejected' END AS status,
    {_bracket_sql(f"regexp_extract(c, '{LINE_RE_RE2}', 1)")} AS s,
    {_bracket_sql(f"regexp_extract(c, '{LINE_RE_RE2}', 2)")} AS p,
    {_bracket_sql(f"regexp_extract(c, '{LINE_RE_RE2}', 3)")} AS o
  FROM _clean_{table_name}
)"""


# SQL common table expressions over the raw tables: ``parsed_lines`` (every
# nt_lines row with its status and terms), ``T`` (the instance triple set) and
# ``S`` (the ontology triple set).  Reference queries for tests start with it.
TRIPLES_SQL = (
    "WITH "
    + parsed_lines_sql("nt_lines", "file, line_no, ingested_at")
    + ",\nparsed_lines AS (SELECT * FROM _parsed_nt_lines),\n"
    + "T AS (SELECT DISTINCT s, p, o FROM _parsed_nt_lines WHERE status = 'valid'),\n"
    + parsed_lines_sql("schema_lines", "line_no")
    + ",\nS AS (SELECT DISTINCT s, p, o FROM _parsed_schema_lines WHERE status = 'valid')\n"
)
