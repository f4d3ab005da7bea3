"""The query workload: triple patterns per query, normalized and prefix-expanded.

``bgp_patterns`` holds one row per triple pattern.  Terms may be padded, bare
IRIs or prefixed names (``cp:Student``); ``prefixes`` maps prefix names to
namespaces.  These jobs turn them into whole N-Triples terms so that a pattern
constant compares with the data by plain string equality.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.functions.terms import normalize_term
from rdfloom.plans.inputs import table, work_dir

PREFIXED_NAME_RE = r"(?s)^([A-Za-z0-9_\-]+):(.*)\z"


def workload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bgp_patterns`` with exact copies of a (query_id, pattern_no) removed."""
    return table(spark, data_dir, "bgp_patterns").dropDuplicates(["query_id", "pattern_no"])


def normalize_patterns(patterns: DataFrame) -> DataFrame:
    """Trim spaces and tabs from s, p, o and bracket bare ``http`` IRIs."""
    return patterns.withColumns({c: normalize_term(c) for c in ("s", "p", "o")})


def unambiguous_prefixes(prefixes: DataFrame) -> DataFrame:
    """Trimmed ``(prefix, namespace)`` pairs of prefixes with exactly one namespace."""
    pairs = prefixes.select(
        F.btrim("prefix", F.lit(" \t")).alias("prefix"), F.btrim("namespace", F.lit(" \t")).alias("namespace")
    ).distinct()
    return pairs.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("_n"), F.first("namespace").alias("namespace")
    ).where(F.col("_n") == 1).drop("_n")


def _prefix_name(c: Column) -> Column:
    candidate = ~(c.startswith("<") | c.startswith('"') | c.startswith("?") | c.startswith("_:"))
    return F.when(candidate & c.rlike(PREFIXED_NAME_RE), F.regexp_extract(c, PREFIXED_NAME_RE, 1))


def expand_prefixed_terms(df: DataFrame, prefixes: DataFrame, cols=("s", "p", "o")) -> DataFrame:
    """Rewrite ``NAME:LOCAL`` terms to ``<namespace LOCAL>`` where NAME is a known prefix.

    Terms with an unknown or ambiguous prefix, and all IRIs, literals,
    variables and blank nodes, are left as they are.  One left join per
    column against the (small) prefix map.
    """
    pm = unambiguous_prefixes(prefixes)
    out = df
    for c in cols:
        name = f"_pfx_{c}"
        ns = f"_ns_{c}"
        out = out.withColumn(name, _prefix_name(F.col(c)))
        out = out.join(
            pm.select(F.col("prefix").alias(name), F.col("namespace").alias(ns)), name, "left"
        )
        local = F.regexp_extract(F.col(c), PREFIXED_NAME_RE, 2)
        out = out.withColumn(
            c, F.when(F.col(ns).isNotNull(), F.concat(F.lit("<"), F.col(ns), local, F.lit(">"))).otherwise(F.col(c))
        ).drop(name, ns)
    return out


def normalize_pattern_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workload patterns with trimmed terms and bracketed bare IRIs."""
    return normalize_patterns(workload_rows(spark, data_dir)).select("query_id", "pattern_no", "s", "p", "o")


def _normalize_sql(x: str) -> str:
    t = f"trim({x}, ' ' || chr(9))"
    return f"CASE WHEN starts_with({t}, 'http') THEN '<' || {t} || '>' ELSE {t} END"


NORMALIZE_PATTERN_TERMS_SQL = f"""
SELECT DISTINCT query_id, pattern_no, {_normalize_sql('s')} AS s, {_normalize_sql('p')} AS p,
       {_normalize_sql('o')} AS o
FROM bgp_patterns"""


def expanded_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized, prefix-expanded patterns with their select lists."""
    pats = normalize_patterns(workload_rows(spark, data_dir))
    return expand_prefixed_terms(pats, table(spark, data_dir, "prefixes"))


def expand_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workload patterns with prefixed names rewritten to full bracketed IRIs."""
    return expanded_patterns(spark, data_dir).select("query_id", "pattern_no", "s", "p", "o")


def _expand_sql(x: str) -> str:
    n = _normalize_sql(x)
    name = f"regexp_extract({n}, '^([A-Za-z0-9_\\-]+):', 1)"
    return f"""CASE WHEN NOT (starts_with({n}, '<') OR starts_with({n}, '"') OR starts_with({n}, '?')
                     OR starts_with({n}, '_:'))
               AND regexp_matches({n}, '^[A-Za-z0-9_\\-]+:')
               AND (SELECT count(*) FROM pm WHERE pm.prefix = {name}) = 1
          THEN '<' || (SELECT any_value(namespace) FROM pm WHERE pm.prefix = {name})
               || substr({n}, length({name}) + 2) || '>'
          ELSE {n} END"""


EXPAND_PREFIXES_SQL = f"""
WITH pm AS (SELECT DISTINCT trim(prefix, ' ' || chr(9)) AS prefix, trim(namespace, ' ' || chr(9)) AS namespace
            FROM prefixes)
SELECT DISTINCT query_id, pattern_no, {_expand_sql('s')} AS s, {_expand_sql('p')} AS p, {_expand_sql('o')} AS o
FROM bgp_patterns"""


@dataclass(frozen=True)
class Query:
    """One workload query: its patterns in order and its select list (or None)."""

    query_id: str
    patterns: tuple[tuple[str, str, str], ...]
    select: tuple[str, ...] | None


_definitions: dict[str, list[Query]] = {}


def workload(spark: SparkSession, data_dir: str) -> list[Query]:
    """The workload's query definitions, read to the driver to build their plans.

    These are query texts (a few rows per query), not data; all matching runs
    in Spark.  Definitions are kept per input fingerprint for the process.
    """
    key = work_dir(spark, data_dir, "bgp_patterns", "prefixes")
    if key not in _definitions:
        _definitions[key] = _read_workload(spark, data_dir)
    return _definitions[key]


def _read_workload(spark: SparkSession, data_dir: str) -> list[Query]:
    rows = expanded_patterns(spark, data_dir).orderBy("query_id", "pattern_no").collect()
    queries: dict[str, list] = {}
    selects: dict[str, tuple[str, ...] | None] = {}
    for r in rows:
        queries.setdefault(r["query_id"], []).append((r["s"], r["p"], r["o"]))
        sv = r["select_vars"]
        if r["query_id"] not in selects or selects[r["query_id"]] is None:
            selects[r["query_id"]] = tuple(v.strip() for v in sv) if sv is not None else None
    return [Query(q, tuple(p), selects[q]) for q, p in sorted(queries.items())]
