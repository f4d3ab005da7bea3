"""What the ontology says about the data: implied class memberships and drift between the two."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.functions.terms import RDF_TYPE, is_literal
from rdfloom.operators.centrality import materialize
from rdfloom.operators.stats import class_pair_cardinality
from rdfloom.plans.inputs import instance_triples, schema_triples, work_dir
from rdfloom.sources.store import saved_parquet, tasks_for

RDFS = "<http://www.w3.org/2000/01/rdf-schema#"
SUBCLASS = RDFS + "subClassOf>"


def superclasses(schema: DataFrame) -> DataFrame:
    """``(class, superclass)`` over any number of subclass steps.

    Each round follows the pairs found last by one more step, until there are
    no new ones, so cycles do no harm.
    """
    direct = schema.where((F.col("p") == SUBCLASS) & ~is_literal("o")).select(F.col("s").alias("class"), F.col("o").alias("superclass"))
    direct, _ = materialize(direct.distinct(), 0)
    found = last = direct
    for r in count(1):
        step = last.withColumnRenamed("superclass", "via").join(direct.withColumnRenamed("class", "via"), "via").select("class", "superclass")
        last, rows = materialize(step.distinct().join(found, ["class", "superclass"], "left_anti"), r)
        if rows == 0:
            return found
        found, _ = materialize(found.unionByName(last), r)


def unstated(stated: DataFrame, implied: DataFrame) -> DataFrame:
    """The distinct implied ``(term, class)`` that are not stated."""
    both = implied.withColumn("stated", F.lit(False)).unionByName(stated.withColumn("stated", F.lit(True)))
    found = both.repartition(tasks_for(stated), "term", "class").groupBy("term", "class").agg(F.max("stated").alias("stated"))
    return found.where(~F.col("stated")).select("term", "class")


def materialize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memberships that subclass relations imply and the data doesn't state.

    Also saves the triple set extended by them, for class patterns that should
    find members of subclasses.
    """
    triples = instance_triples(spark, data_dir)
    stated = triples.where(F.col("p") == RDF_TYPE).select(F.col("s").alias("term"), F.col("o").alias("class"))
    up = superclasses(schema_triples(spark, data_dir))
    implied = unstated(stated, stated.join(up, "class").select("term", F.col("superclass").alias("class")))
    base = work_dir(spark, data_dir, "nt_lines", "schema_lines")
    new = saved_parquet(spark, base + "/implied_types", lambda: implied)
    typed = new.select(F.col("term").alias("s"), F.lit(RDF_TYPE).alias("p"), F.col("class").alias("o"))
    saved_parquet(spark, base + "/extended_triples", lambda: triples.unionByName(typed))
    return new


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class relations of the ontology against those of the data.

    A relation is declared by the ontology itself, inherited from superclasses
    of its ends, or undeclared.  Declared relations without links are listed too.
    """
    schema = schema_triples(spark, data_dir)
    key = ["s_class", "p", "o_class"]
    declared = schema.where(~is_literal("o") & (F.col("p") != RDF_TYPE) & ~F.startswith("p", F.lit(RDFS))).select(
        F.col("s").alias("s_class"), "p", F.col("o").alias("o_class")).distinct()
    observed = class_pair_cardinality(instance_triples(spark, data_dir)).select(*key, "n_links")
    up = superclasses(schema)

    def widened(rows: DataFrame, end: str) -> DataFrame:
        """Rows with the class of one end, or any superclass of it, in ``up_<end>``."""
        above = up.select(F.col("class").alias(end), F.col("superclass").alias(f"up_{end}"))
        return rows.withColumn(f"up_{end}", F.col(end)).unionByName(rows.join(above, end))

    ends = declared.select(F.col("s_class").alias("up_s_class"), "p", F.col("o_class").alias("up_o_class"))
    inherited = widened(widened(observed.select(*key), "s_class"), "o_class").join(ends, ["up_s_class", "p", "up_o_class"]).select(*key).distinct()
    return (observed.join(declared.withColumn("declared", F.lit(True)), key, "full")
            .join(inherited.withColumn("inherited", F.lit(True)), key, "left")
            .select(*key, F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.when(F.col("declared"), "declared").when(F.col("inherited"), "inherited").otherwise("undeclared").alias("status")))
