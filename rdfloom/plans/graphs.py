"""Graph construction and statistics jobs over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rdfloom.operators import graph, stats
from rdfloom.plans.inputs import TRIPLES_SQL, instance_triples, schema_triples, work_dir
from rdfloom.sources.store import saved_parquet

_TYPE = "'<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'"
_LINK_VIEWS = f"L AS (SELECT s AS src, p, o AS dst FROM T WHERE p <> {_TYPE} AND NOT starts_with(o, '\"')),\n" \
             f"TY AS (SELECT DISTINCT s AS term, o AS class FROM T WHERE p = {_TYPE})\n"
GRAPH_SQL = TRIPLES_SQL + ", " + _LINK_VIEWS


def build_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the entity, link and schema tables; return the distinct links.

    Each table is a stage of its own that is skipped when already saved.
    """
    triples = instance_triples(spark, data_dir)
    schema = schema_triples(spark, data_dir)
    base = work_dir(spark, data_dir, "nt_lines", "schema_lines") + "/graphs"
    saved_parquet(spark, base + "/entities", lambda: graph.entities(triples))
    saved_parquet(spark, base + "/schema_vertices", lambda: graph.schema_vertices(schema).coalesce(1))
    saved_parquet(spark, base + "/schema_edges", lambda: graph.schema_edges(schema).coalesce(1))
    return saved_parquet(spark, base + "/links", lambda: graph.links(triples))


BUILD_GRAPHS_SQL = GRAPH_SQL + "SELECT src, p, dst FROM L"


def entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per instance vertex with its classes and literal attributes."""
    return graph.entities(instance_triples(spark, data_dir))


ENTITIES_SQL = GRAPH_SQL + """, V AS (SELECT s AS term FROM T UNION SELECT dst FROM L)
SELECT V.term,
  coalesce((SELECT list_sort(list(DISTINCT o)) FROM T WHERE T.s = V.term AND T.p = """ + _TYPE + """), []::VARCHAR[]) AS types,
  coalesce((SELECT list_sort(list(DISTINCT {'p': p, 'value': o})) FROM T
            WHERE T.s = V.term AND T.p <> """ + _TYPE + """ AND starts_with(T.o, '"')),
           []::STRUCT(p VARCHAR, value VARCHAR)[]) AS attrs
FROM V"""


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids of the instance vertices in ascending term order."""
    return graph.term_dictionary(graph.vertices(instance_triples(spark, data_dir)))


TERM_DICTIONARY_SQL = GRAPH_SQL + """, V AS (SELECT s AS term FROM T UNION SELECT dst FROM L)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::BIGINT AS id FROM V"""


def encode_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instance links as integer vertex pairs with their predicate."""
    triples = instance_triples(spark, data_dir)
    return graph.encode_links(triples, graph.term_dictionary(graph.vertices(triples)))


ENCODE_LINKS_SQL = GRAPH_SQL + """, V AS (SELECT s AS term FROM T UNION SELECT dst FROM L),
D AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::BIGINT AS id FROM V)
SELECT a.id AS src_id, b.id AS dst_id, L.p FROM L JOIN D a ON a.term = L.src JOIN D b ON b.term = L.dst"""


def schema_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subject and object of the ontology, literals included."""
    return graph.schema_vertices(schema_triples(spark, data_dir))


SCHEMA_VERTICES_SQL = TRIPLES_SQL + "SELECT s AS term FROM S UNION SELECT o FROM S"


def schema_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ontology triple as a directed labelled edge."""
    return graph.schema_edges(schema_triples(spark, data_dir))


SCHEMA_EDGES_SQL = TRIPLES_SQL + "SELECT s AS src, p, o AS dst FROM S"


def symmetrize_schema_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ontology edge in both directions, parallel and repeated edges kept."""
    return graph.symmetrize(graph.schema_edges(schema_triples(spark, data_dir)))


SYMMETRIZE_SCHEMA_EDGES_SQL = TRIPLES_SQL + "SELECT s AS src, p, o AS dst FROM S UNION ALL SELECT o, p, s FROM S"


def typed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instance link with the class lists of both ends."""
    return graph.typed_links(instance_triples(spark, data_dir))


TYPED_LINKS_SQL = GRAPH_SQL + """, C AS (SELECT term, list_sort(list(class)) AS types FROM TY GROUP BY term)
SELECT L.src, L.p, L.dst, coalesce(a.types, []::VARCHAR[]) AS src_types, coalesce(b.types, []::VARCHAR[]) AS dst_types
FROM L LEFT JOIN C a ON a.term = L.src LEFT JOIN C b ON b.term = L.dst"""


def entity_type_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct entity-to-class pairs."""
    return graph.entity_type_index(instance_triples(spark, data_dir))


ENTITY_TYPE_INDEX_SQL = GRAPH_SQL + "SELECT term, class FROM TY"


def class_pair_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject class, predicate and object class: links and distinct objects."""
    return stats.class_pair_cardinality(instance_triples(spark, data_dir))


CLASS_PAIR_CARDINALITY_SQL = GRAPH_SQL + """
SELECT a.class AS s_class, L.p, b.class AS o_class, count(*) AS n_links, count(DISTINCT L.dst) AS n_objects
FROM L JOIN TY a ON a.term = L.src JOIN TY b ON b.term = L.dst GROUP BY ALL"""


def approx_class_pair_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-pair link counts with sketch-estimated distinct objects."""
    return stats.approx_class_pair_cardinality(instance_triples(spark, data_dir))


def class_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: entities taking part in at least one link."""
    return stats.class_frequency(instance_triples(spark, data_dir))


CLASS_FREQUENCY_SQL = GRAPH_SQL + """, E AS (SELECT src AS term FROM L UNION SELECT dst FROM L)
SELECT class, count(*) AS n_entities FROM TY WHERE term IN (SELECT term FROM E) GROUP BY class"""


def class_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: summed in- and out-degree of its entities."""
    return stats.class_load(instance_triples(spark, data_dir))


CLASS_LOAD_SQL = GRAPH_SQL + """, DEG AS (SELECT term, count(*) AS deg FROM
  (SELECT src AS term FROM L UNION ALL SELECT dst FROM L) GROUP BY term)
SELECT class, sum(deg)::BIGINT AS load FROM TY JOIN DEG USING (term) GROUP BY class HAVING sum(deg) > 0"""


def normalized_class_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class load min-max normalized to [0, 1]."""
    return stats.min_max_normalize(class_load(spark, data_dir), "load", "norm")


NORMALIZED_CLASS_LOAD_SQL = CLASS_LOAD_SQL.replace(
    "SELECT class, sum(deg)::BIGINT AS load FROM TY JOIN DEG USING (term) GROUP BY class HAVING sum(deg) > 0",
    """, CL AS (SELECT class, sum(deg)::BIGINT AS load FROM TY JOIN DEG USING (term) GROUP BY class HAVING sum(deg) > 0)
SELECT class, load, CASE WHEN max(load) OVER () = min(load) OVER () THEN 0.0
  ELSE (load - min(load) OVER ())::DOUBLE / (max(load) OVER () - min(load) OVER ()) END AS norm FROM CL""",
)


def entity_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out- and in-degree of every vertex of the link graph."""
    return stats.entity_degrees(instance_triples(spark, data_dir))


ENTITY_DEGREES_SQL = GRAPH_SQL + """
SELECT term, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree FROM
  (SELECT src AS term, 1 AS o, 0 AS i FROM L UNION ALL SELECT dst, 0, 1 FROM L) GROUP BY term"""


def hub_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most connected instance vertices."""
    return stats.hub_entities(instance_triples(spark, data_dir), 20)


HUB_ENTITIES_SQL = GRAPH_SQL + """, D AS (SELECT term, count(*) AS degree FROM
  (SELECT src AS term FROM L UNION ALL SELECT dst FROM L) GROUP BY term)
SELECT (row_number() OVER (ORDER BY degree DESC, term))::INT AS rank, term, degree
FROM D ORDER BY degree DESC, term LIMIT 20"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples by kind, vertices, predicates and classes."""
    return stats.dataset_summary(instance_triples(spark, data_dir))


DATASET_SUMMARY_SQL = GRAPH_SQL + f"""
SELECT (SELECT count(*) FROM T) AS n_triples,
       (SELECT count(*) FROM T WHERE p = {_TYPE}) AS n_type,
       (SELECT count(*) FROM T WHERE p <> {_TYPE} AND starts_with(o, '"')) AS n_literal,
       (SELECT count(*) FROM L) AS n_links,
       (SELECT count(*) FROM (SELECT s FROM T UNION SELECT dst FROM L)) AS n_vertices,
       (SELECT count(DISTINCT p) FROM T) AS n_predicates,
       (SELECT count(DISTINCT o) FROM T WHERE p = {_TYPE}) AS n_classes"""


def predicate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predicate: triples, distinct subjects, objects and literal objects."""
    return stats.predicate_statistics(instance_triples(spark, data_dir))


PREDICATE_STATISTICS_SQL = TRIPLES_SQL + """
SELECT p, count(*) AS n_triples, count(DISTINCT s) AS n_subjects, count(DISTINCT o) AS n_objects,
       count(DISTINCT CASE WHEN starts_with(o, '"') THEN o END) AS n_literal_objects
FROM T GROUP BY p"""


def approx_predicate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predicate: exact triples and sketch-estimated distinct subjects and objects."""
    return stats.approx_predicate_statistics(instance_triples(spark, data_dir))
