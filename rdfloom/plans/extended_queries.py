"""Queries that go beyond plain triple patterns: paths, optional and excluded parts, dates by value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.functions.dates import DATE_TYPES, date_pattern, has_date_type, literal_date
from rdfloom.operators.groups import excluded, group_solutions, optional, required
from rdfloom.operators.paths import match_path, step
from rdfloom.plans.inputs import TRIPLES_SQL, instance_triples, work_dir
from rdfloom.plans.queries import HUB_INSTITUTE, HUB_PROFESSOR, TYPE, ont
from rdfloom.sources.store import saved_parquet

_cites, _author, _part, _member, _degree = (step(ont(x)) for x in ("cites", "authoredBy", "partOf", "affiliatedWith", "degreeFrom"))
#: Name, path, start and end of each question; an end that is None is open.
PATHS = [
    ("builds_on", _cites.repeated() / _author, None, HUB_PROFESSOR),
    ("sources", ~_author / _cites.repeated(), HUB_PROFESSOR, None),
    ("parts", _part.repeated(), None, None),
    ("members", _member / _part.maybe_repeated(), None, HUB_INSTITUTE),
    ("circle", (~_author / _author).repeated(), HUB_PROFESSOR, None),
    ("linked", _author / (_degree | _member / _part.repeated()), None, HUB_INSTITUTE),
]


def match_property_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations of citations, parts of parts and circles of co-authors, over any number of steps."""
    triples = instance_triples(spark, data_dir)
    found = [match_path(triples, path, start, end).select(F.lit(name).alias("query"), "start_term", "end_term")
             for name, path, start, end in PATHS]
    return reduce(DataFrame.unionByName, found)


MATCH_PROPERTY_PATHS_SQL = TRIPLES_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + f""",
cites AS (SELECT s, o FROM T WHERE p = '{ont("cites")}'),
author AS (SELECT s, o FROM T WHERE p = '{ont("authoredBy")}'),
part AS (SELECT s, o FROM T WHERE p = '{ont("partOf")}'),
member AS (SELECT s, o FROM T WHERE p = '{ont("affiliatedWith")}'),
degree AS (SELECT s, o FROM T WHERE p = '{ont("degreeFrom")}'),
own AS (SELECT s FROM author WHERE o = '{HUB_PROFESSOR}'),
citing AS (SELECT c.s FROM cites c JOIN own ON c.o = own.s UNION SELECT c.s FROM cites c JOIN citing x ON c.o = x.s),
cited AS (SELECT c.o FROM cites c JOIN own ON c.s = own.s UNION SELECT c.o FROM cites c JOIN cited x ON c.s = x.o),
parts AS (SELECT s, o FROM part UNION SELECT x.s, part.o FROM parts x JOIN part ON x.o = part.s),
circle AS (SELECT a.o FROM author a JOIN own ON a.s = own.s
           UNION SELECT b.o FROM circle x JOIN author a ON a.o = x.o JOIN author b ON b.s = a.s)
SELECT 'builds_on' AS query, s AS start_term, '{HUB_PROFESSOR}' AS end_term FROM citing
UNION SELECT 'sources', '{HUB_PROFESSOR}', o FROM cited
UNION SELECT 'parts', s, o FROM parts
UNION SELECT 'members', s, o FROM member WHERE o = '{HUB_INSTITUTE}'
UNION SELECT 'members', m.s, x.o FROM member m JOIN parts x ON m.o = x.s WHERE x.o = '{HUB_INSTITUTE}'
UNION SELECT 'circle', '{HUB_PROFESSOR}', o FROM circle
UNION SELECT 'linked', a.s, d.o FROM author a JOIN degree d ON a.o = d.s WHERE d.o = '{HUB_INSTITUTE}'
UNION SELECT 'linked', a.s, x.o FROM author a JOIN member m ON a.o = m.s JOIN parts x ON m.o = x.s WHERE x.o = '{HUB_INSTITUTE}'"""


def match_optional_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory of professors who don't head their faculty, with a phone or else an email, and an address if known."""
    directory = required(
        ("?x", TYPE, ont("Professor")), ("?x", ont("name"), "?name"), ("?x", ont("affiliatedWith"), "?f"),
        optional(("?x", ont("phone"), "?contact")),
        optional(("?x", ont("email"), "?contact")),
        optional(("?x", ont("address"), "?a"), optional(("?a", ont("city"), "?city"))),
        excluded(("?x", ont("heads"), "?f")))
    return group_solutions(instance_triples(spark, data_dir), directory, ["x", "name", "f", "contact", "a", "city"])


MATCH_OPTIONAL_EXCLUDED_SQL = TRIPLES_SQL + f"""
SELECT DISTINCT c.s AS x, n.o AS name, f.o AS f, coalesce(ph.o, e.o) AS contact, a.o AS a, city.o AS city
FROM T c JOIN T n ON n.s = c.s AND n.p = '{ont("name")}' JOIN T f ON f.s = c.s AND f.p = '{ont("affiliatedWith")}'
LEFT JOIN T ph ON ph.s = c.s AND ph.p = '{ont("phone")}'
LEFT JOIN T e ON e.s = c.s AND e.p = '{ont("email")}' AND ph.o IS NULL
LEFT JOIN T a ON a.s = c.s AND a.p = '{ont("address")}'
LEFT JOIN T city ON city.s = a.o AND city.p = '{ont("city")}'
WHERE c.p = '{TYPE}' AND c.o = '{ont("Professor")}'
  AND NOT EXISTS (SELECT 1 FROM T h WHERE h.s = c.s AND h.p = '{ont("heads")}' AND h.o = f.o)"""


def date_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples whose literal has a date's type, with ``starts_on``; saved on first use.

    Each file covers a narrow range of dates, so a search skips the others.
    """
    def build() -> DataFrame:
        typed = instance_triples(spark, data_dir).where(has_date_type(F.col("o"))).withColumn("starts_on", literal_date(F.col("o")))
        keys = ("starts_on", "p", "s", "o")
        return typed.repartitionByRange(*keys).sortWithinPartitions(*keys)

    return saved_parquet(spark, work_dir(spark, data_dir, "nt_lines") + "/date_literals", build)


def invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples whose literal has a date's type, but no valid text for it."""
    return date_literals(spark, data_dir).where("starts_on is null").select("s", "p", "o")


def match_date_range(spark: SparkSession, data_dir: str, first: str = "2015-01-01", last: str = "2019-12-31") -> DataFrame:
    """Triples whose literal has a date from ``first`` to ``last``, however it is written."""
    return date_literals(spark, data_dir).where(F.col("starts_on").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def _date_sql(name: str) -> str:
    ending = f'"^^<http://www.w3.org/2001/XMLSchema#{name}>'
    text = f"trim(substr(o, 2, length(o) - {len(ending) + 1}), ' ' || chr(9))"
    return f"WHEN ends_with(o, '{ending}') THEN try_cast(regexp_extract({text}, '{date_pattern(name)}', 1) || '{DATE_TYPES[name][2]}' AS DATE)"


MATCH_DATE_RANGE_SQL = TRIPLES_SQL + f""",
D AS (SELECT s, p, o, CASE {" ".join(map(_date_sql, DATE_TYPES))} END AS starts_on FROM T)
SELECT * FROM D WHERE starts_on BETWEEN DATE '2015-01-01' AND DATE '2019-12-31'"""
