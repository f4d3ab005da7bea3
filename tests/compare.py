"""Helpers to compare a Spark result with a reference answer as a bag of rows."""

from __future__ import annotations

import collections
import datetime
import math

import duckdb

TABLES = ("nt_lines", "schema_lines", "bgp_patterns", "prefixes", "manual_class_index", "same_as_lines")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    out = []
    for r in rel.fetchall():
        out.append(tuple(dict(x) if isinstance(x, dict) else x for x in r))
    return out


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, data_dir: str, sql: str) -> tuple[int, int, list, list]:
    cols = [f'"{c}"' for c in spark_df.columns]
    a = bag(spark_rows(spark_df))
    b = bag(duckdb_rows(data_dir, sql, cols))
    only_spark = list((a - b).items())[:5]
    only_ref = list((b - a).items())[:5]
    return sum(a.values()), sum(b.values()), only_spark, only_ref
