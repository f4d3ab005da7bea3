"""Named graph-pattern queries over the campus knowledge graph.

Each job answers one basic graph pattern over the whole instance triple set
and returns one column per variable.  They cover the pattern shapes the
engine supports: class scans, bound subjects or objects, predicate scans,
variable predicates, stars, chains, cycles, cross products, self-loops,
ground (existence) patterns, quoted and typed literal constants, prefixed
names and padded bare IRIs.

The ``*_SQL`` constants state the same queries as self-joins over the triple
set for an independent SQL engine, used as reference answers in tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.functions.terms import RDF_TYPE
from rdfloom.operators.matching import join_solutions as natural_join
from rdfloom.operators.matching import solutions
from rdfloom.plans.inputs import TRIPLES_SQL, instance_triples, table
from rdfloom.plans.patterns import expand_prefixed_terms, normalize_patterns, workload_rows

# Namespaces of the campus vocabulary (classes and properties) and of its entities.
ONT = "http://kb.campus.example/ont#"
ID = "http://kb.campus.example/id/"


def ont(name: str) -> str:
    return f"<{ONT}{name}>"


def ent(name: str) -> str:
    return f"<{ID}{name}>"


TYPE = RDF_TYPE
HUB_INSTITUTE = ent("inst0")
HUB_FACULTY = ent("inst0/fac0")
HUB_PROFESSOR = ent("inst0/fac0/prof0")


def _answer(spark: SparkSession, data_dir: str, patterns: Sequence[tuple[str, str, str]],
            columns: Sequence[str], select: Sequence[str] | None = None) -> DataFrame:
    return solutions(instance_triples(spark, data_dir), patterns, columns, select)


def match_class_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the class Student (the largest class scan)."""
    return _answer(spark, data_dir, [("?x", TYPE, ont("Student"))], ["x"])


def match_bound_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modules taught by one professor."""
    return _answer(spark, data_dir, [(HUB_PROFESSOR, ont("teaches"), "?o")], ["o"])


def match_predicate_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """PhD students and their supervisors: every pair of one predicate."""
    return _answer(spark, data_dir, [("?s", ont("supervisedBy"), "?o")], ["s", "o"])


def describe_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything stated about one professor: predicates and values."""
    return _answer(spark, data_dir, [(HUB_PROFESSOR, "?p", "?o")], ["p", "o"])


def incoming_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects and predicates of every triple pointing at the hub faculty."""
    return _answer(spark, data_dir, [("?s", "?p", HUB_FACULTY)], ["s", "p"])


def predicates_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicates linking the hub faculty to the hub institute."""
    return _answer(spark, data_dir, [(HUB_FACULTY, "?p", HUB_INSTITUTE)], ["p"])


def full_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pattern ``?s ?p ?o``: every triple."""
    return _answer(spark, data_dir, [("?s", "?p", "?o")], ["s", "p", "o"])


def star_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Professors of the hub faculty with name, email and phone."""
    return _answer(spark, data_dir, [
        ("?x", TYPE, ont("Professor")),
        ("?x", ont("affiliatedWith"), HUB_FACULTY),
        ("?x", ont("name"), "?n"),
        ("?x", ont("email"), "?e"),
        ("?x", ont("phone"), "?t"),
    ], ["x", "n", "e", "t"])


def chain_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students of the faculties of the hub institute, with their email."""
    return _answer(spark, data_dir, [
        ("?x", TYPE, ont("Student")),
        ("?y", TYPE, ont("Faculty")),
        ("?x", ont("affiliatedWith"), "?y"),
        ("?y", ont("partOf"), HUB_INSTITUTE),
        ("?x", ont("email"), "?e"),
    ], ["x", "y", "e"])


def cyclic_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """PhD students enrolled in an advanced module taught by their own supervisor."""
    return _answer(spark, data_dir, [
        ("?x", TYPE, ont("PhDStudent")),
        ("?y", TYPE, ont("Professor")),
        ("?z", TYPE, ont("AdvancedModule")),
        ("?x", ont("supervisedBy"), "?y"),
        ("?y", ont("teaches"), "?z"),
        ("?x", ont("enrolledIn"), "?z"),
    ], ["x", "y", "z"])


def cycle_with_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """PhD students with the institute they studied at that their faculty belongs to.

    Projected on ?x and ?y; a pair repeats once per connecting faculty.
    """
    return _answer(spark, data_dir, [
        ("?x", TYPE, ont("PhDStudent")),
        ("?y", TYPE, ont("Institute")),
        ("?z", TYPE, ont("Faculty")),
        ("?x", ont("affiliatedWith"), "?z"),
        ("?z", ont("partOf"), "?y"),
        ("?x", ont("degreeFrom"), "?y"),
    ], ["x", "y"], select=["?x", "?y"])


def cross_product_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class of the hub institute with every name of the hub faculty."""
    return _answer(spark, data_dir, [
        (HUB_INSTITUTE, TYPE, "?t"),
        (HUB_FACULTY, ont("name"), "?n"),
    ], ["t", "n"])


def join_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teaching assistants, their modules and those modules' teachers.

    Two solution tables computed separately, then naturally joined on ``m``.
    """
    triples = instance_triples(spark, data_dir)
    left = solutions(triples, [("?x", TYPE, ont("TeachingAssistant")), ("?x", ont("assists"), "?m")], ["x", "m"])
    right = solutions(triples, [("?t", ont("teaches"), "?m")], ["t", "m"])
    return natural_join(left, right).select("x", "m", "t")


def self_loop_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers that cite themselves."""
    return _answer(spark, data_dir, [("?x", ont("cites"), "?x")], ["x"])


def ground_pattern_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heads of the hub faculty, if that faculty is part of the hub institute."""
    return _answer(spark, data_dir, [
        (HUB_FACULTY, ont("partOf"), HUB_INSTITUTE),
        ("?x", ont("heads"), HUB_FACULTY),
    ], ["x"])


# A title literal with quotes, an apostrophe, '?' and '#'.
QUOTED_TITLE = "\"Why 'Sparse' Graphs? #1\""


def quoted_constant_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers with one exact title, with their authors."""
    return _answer(spark, data_dir, [
        ("?x", ont("title"), QUOTED_TITLE),
        ("?x", ont("authoredBy"), "?a"),
    ], ["x", "a"])


def variable_case_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts of the parts of the hub institute; ``?x`` and ``?X`` are different variables."""
    return _answer(spark, data_dir, [
        ("?x", ont("partOf"), "?X"),
        ("?X", ont("partOf"), HUB_INSTITUTE),
    ], ["x_lower", "x_upper"])


def unknown_constant_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students of a faculty that does not exist: an empty answer, not an error."""
    return _answer(spark, data_dir, [
        ("?x", TYPE, ont("Student")),
        ("?x", ont("affiliatedWith"), ent("inst0/fac999999")),
    ], ["x"])


def variable_predicate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every way a paper refers to one professor (``?p`` binds the predicate IRI)."""
    return _answer(spark, data_dir, [
        ("?d", TYPE, ont("Paper")),
        ("?d", "?p", HUB_PROFESSOR),
    ], ["d", "p"])


# The prefixed-name query as a user writes it.
PREFIXED_PATTERNS = [("?x", "rdf:type", "cp:Institute"), ("?x", "cp:name", "?n")]


def prefixed_name_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institutes and their names, written with prefixed names and expanded by the prefix map."""
    written = spark.createDataFrame(
        [(i, s, p, o) for i, (s, p, o) in enumerate(PREFIXED_PATTERNS)], "pattern_no int, s string, p string, o string"
    )
    expanded = expand_prefixed_terms(written, table(spark, data_dir, "prefixes")).orderBy("pattern_no").collect()
    patterns = [(r["s"], r["p"], r["o"]) for r in expanded]
    return _answer(spark, data_dir, patterns, ["x", "n"])


def repeated_pattern_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modules, with the class pattern written twice: matches as once."""
    return _answer(spark, data_dir, [("?x", TYPE, ont("Module")), ("?x", TYPE, ont("Module"))], ["x"])


# A year literal written with its XML Schema datatype.
YEAR_2021 = '"2021"^^<http://www.w3.org/2001/XMLSchema#gYear>'


def typed_literal_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers of the year 2021, matched on the whole typed literal."""
    return _answer(spark, data_dir, [("?d", ont("year"), YEAR_2021)], ["d"], select=["?d"])


def hot_object_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone holding a degree from the hub institute (the most skewed object)."""
    return _answer(spark, data_dir, [("?x", ont("degreeFrom"), HUB_INSTITUTE)], ["x"])


def bare_iri_pattern(spark: SparkSession, data_dir: str, query_id: str = "cq21") -> DataFrame:
    """Members of class Lab, from a workload pattern written padded and unbracketed."""
    rows = normalize_patterns(workload_rows(spark, data_dir).where(F.col("query_id") == query_id)) \
        .orderBy("pattern_no").collect()
    patterns = [(r["s"], r["p"], r["o"]) for r in rows]
    return _answer(spark, data_dir, patterns, ["x"])


def _sql(body: str) -> str:
    return TRIPLES_SQL + body


def _q(term: str) -> str:
    return "'" + term.replace("'", "''") + "'"


_T, _S, _FAC, _INST, _PROF = _q(TYPE), _q(ont("Student")), _q(HUB_FACULTY), _q(HUB_INSTITUTE), _q(HUB_PROFESSOR)

MATCH_CLASS_MEMBERS_SQL = _sql(f"SELECT s AS x FROM T WHERE p = {_T} AND o = {_S}")
MATCH_BOUND_SUBJECT_SQL = _sql(f"SELECT o FROM T WHERE s = {_PROF} AND p = {_q(ont('teaches'))}")
MATCH_PREDICATE_SCAN_SQL = _sql(f"SELECT s, o FROM T WHERE p = {_q(ont('supervisedBy'))}")
DESCRIBE_ENTITY_SQL = _sql(f"SELECT p, o FROM T WHERE s = {_PROF}")
INCOMING_LINKS_SQL = _sql(f"SELECT s, p FROM T WHERE o = {_FAC}")
PREDICATES_BETWEEN_SQL = _sql(f"SELECT p FROM T WHERE s = {_FAC} AND o = {_INST}")
FULL_SCAN_SQL = _sql("SELECT s, p, o FROM T")
STAR_QUERY_SQL = _sql(f"""SELECT a.s AS x, c.o AS n, d.o AS e, f.o AS t
FROM T a JOIN T b ON b.s = a.s JOIN T c ON c.s = a.s JOIN T d ON d.s = a.s JOIN T f ON f.s = a.s
WHERE a.p = {_T} AND a.o = {_q(ont('Professor'))}
  AND b.p = {_q(ont('affiliatedWith'))} AND b.o = {_FAC}
  AND c.p = {_q(ont('name'))} AND d.p = {_q(ont('email'))} AND f.p = {_q(ont('phone'))}""")
CHAIN_QUERY_SQL = _sql(f"""SELECT c.s AS x, c.o AS y, e.o AS e
FROM T d JOIN T b ON b.s = d.s JOIN T c ON c.o = d.s JOIN T a ON a.s = c.s JOIN T e ON e.s = c.s
WHERE d.p = {_q(ont('partOf'))} AND d.o = {_INST} AND b.p = {_T} AND b.o = {_q(ont('Faculty'))}
  AND c.p = {_q(ont('affiliatedWith'))} AND a.p = {_T} AND a.o = {_S} AND e.p = {_q(ont('email'))}""")
CYCLIC_QUERY_SQL = _sql(f"""SELECT s1.s AS x, s1.o AS y, t1.o AS z
FROM T s1 JOIN T t1 ON t1.s = s1.o JOIN T e1 ON e1.s = s1.s AND e1.o = t1.o
  JOIN T a ON a.s = s1.s JOIN T b ON b.s = s1.o JOIN T c ON c.s = t1.o
WHERE s1.p = {_q(ont('supervisedBy'))} AND t1.p = {_q(ont('teaches'))} AND e1.p = {_q(ont('enrolledIn'))}
  AND a.p = {_T} AND a.o = {_q(ont('PhDStudent'))} AND b.p = {_T} AND b.o = {_q(ont('Professor'))}
  AND c.p = {_T} AND c.o = {_q(ont('AdvancedModule'))}""")
CYCLE_WITH_PROJECTION_SQL = _sql(f"""SELECT af.s AS x, po.o AS y
FROM T af JOIN T po ON po.s = af.o JOIN T df ON df.s = af.s AND df.o = po.o
  JOIN T a ON a.s = af.s JOIN T b ON b.s = po.o JOIN T c ON c.s = af.o
WHERE af.p = {_q(ont('affiliatedWith'))} AND po.p = {_q(ont('partOf'))} AND df.p = {_q(ont('degreeFrom'))}
  AND a.p = {_T} AND a.o = {_q(ont('PhDStudent'))} AND b.p = {_T} AND b.o = {_q(ont('Institute'))}
  AND c.p = {_T} AND c.o = {_q(ont('Faculty'))}""")
CROSS_PRODUCT_QUERY_SQL = _sql(f"""SELECT a.o AS t, b.o AS n FROM T a, T b
WHERE a.s = {_INST} AND a.p = {_T} AND b.s = {_FAC} AND b.p = {_q(ont('name'))}""")
JOIN_SOLUTIONS_SQL = _sql(f"""SELECT l.x, l.m, r.t FROM
 (SELECT a.s AS x, b.o AS m FROM T a JOIN T b ON b.s = a.s
  WHERE a.p = {_T} AND a.o = {_q(ont('TeachingAssistant'))} AND b.p = {_q(ont('assists'))}) l
 JOIN (SELECT s AS t, o AS m FROM T WHERE p = {_q(ont('teaches'))}) r ON r.m = l.m""")
SELF_LOOP_PATTERN_SQL = _sql(f"SELECT s AS x FROM T WHERE p = {_q(ont('cites'))} AND s = o")
GROUND_PATTERN_QUERY_SQL = _sql(f"""SELECT s AS x FROM T WHERE p = {_q(ont('heads'))} AND o = {_FAC}
  AND EXISTS (SELECT 1 FROM T g WHERE g.s = {_FAC} AND g.p = {_q(ont('partOf'))} AND g.o = {_INST})""")
QUOTED_CONSTANT_QUERY_SQL = _sql(f"""SELECT a.s AS x, b.o AS a FROM T a JOIN T b ON b.s = a.s
WHERE a.p = {_q(ont('title'))} AND a.o = {_q(QUOTED_TITLE)} AND b.p = {_q(ont('authoredBy'))}""")
VARIABLE_CASE_QUERY_SQL = _sql(f"""SELECT a.s AS x_lower, a.o AS x_upper FROM T a JOIN T b ON b.s = a.o
WHERE a.p = {_q(ont('partOf'))} AND b.p = {_q(ont('partOf'))} AND b.o = {_INST}""")
UNKNOWN_CONSTANT_QUERY_SQL = _sql(f"""SELECT a.s AS x FROM T a JOIN T b ON b.s = a.s
WHERE a.p = {_T} AND a.o = {_S} AND b.p = {_q(ont('affiliatedWith'))} AND b.o = {_q(ent('inst0/fac999999'))}""")
VARIABLE_PREDICATE_QUERY_SQL = _sql(f"""SELECT a.s AS d, b.p AS p FROM T a JOIN T b ON b.s = a.s
WHERE a.p = {_T} AND a.o = {_q(ont('Paper'))} AND b.o = {_PROF}""")
PREFIXED_NAME_QUERY_SQL = _sql(f"""SELECT a.s AS x, b.o AS n FROM T a JOIN T b ON b.s = a.s
WHERE a.p = {_T} AND a.o = {_q(ont('Institute'))} AND b.p = {_q(ont('name'))}""")
REPEATED_PATTERN_QUERY_SQL = _sql(f"SELECT s AS x FROM T WHERE p = {_T} AND o = {_q(ont('Module'))}")
TYPED_LITERAL_LOOKUP_SQL = _sql(f"SELECT s AS d FROM T WHERE p = {_q(ont('year'))} AND o = {_q(YEAR_2021)}")
HOT_OBJECT_LOOKUP_SQL = _sql(f"SELECT s AS x FROM T WHERE p = {_q(ont('degreeFrom'))} AND o = {_INST}")
BARE_IRI_PATTERN_SQL = _sql(f"SELECT s AS x FROM T WHERE p = {_T} AND o = {_q(ont('Lab'))}")
