"""Merge entities that are recorded under several terms, before anything is built on the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rdfloom.operators.identity import SAME_AS, canonical_terms as group_terms, merge_terms, same_as_links
from rdfloom.plans.inputs import TRIPLES_SQL, instance_triples, parsed_lines_sql, table, work_dir
from rdfloom.sources.ntriples import parse_lines, triples_of
from rdfloom.sources.store import saved_parquet

LINK_TABLE = "same_as_lines"


def linked_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The triples of the instance data and of the link dump together; some can be in both."""
    dump = triples_of(parse_lines(table(spark, data_dir, LINK_TABLE)))
    return instance_triples(spark, data_dir).unionByName(dump.select("s", "p", "o"))


def canonical_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term that a link names with the term that stands for its entity; saved on first use."""
    base = work_dir(spark, data_dir, "nt_lines", LINK_TABLE) + "/canonical_terms"
    return saved_parquet(spark, base, lambda: group_terms(same_as_links(linked_triples(spark, data_dir))))


def merge_same_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole graph with one term for each entity; saved on first use."""
    base = work_dir(spark, data_dir, "nt_lines", LINK_TABLE) + "/merged_triples"
    return saved_parquet(spark, base, lambda: merge_terms(linked_triples(spark, data_dir), canonical_terms(spark, data_dir)))


MERGE_SAME_ENTITIES_SQL = TRIPLES_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + f""",
{parsed_lines_sql(LINK_TABLE, "line_id")},
A AS (SELECT s, p, o FROM T UNION SELECT s, p, o FROM _parsed_{LINK_TABLE} WHERE status = 'valid'),
L AS (SELECT s AS a, o AS b FROM A WHERE p = '{SAME_AS}' AND NOT starts_with(o, '"')),
E AS (SELECT a, b FROM L UNION SELECT b, a FROM L),
R AS (SELECT a AS term, a AS other FROM E UNION SELECT term, b FROM R JOIN E ON other = a),
C AS (SELECT term, min(other) AS first FROM R GROUP BY term)
SELECT DISTINCT coalesce(x.first, s) AS s, p, coalesce(y.first, o) AS o
FROM A LEFT JOIN C x ON x.term = s LEFT JOIN C y ON y.term = o
WHERE p <> '{SAME_AS}' OR starts_with(o, '"')"""
