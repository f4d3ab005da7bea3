"""The graph's change log: what every delivery adds to the graph and removes from it.

Deliveries are stored as files of their own, which a stream picks up.  For each batch,
a triple's presence in the successive deliveries of a file gives moves: +1 where the
file begins to hold it, -1 where it ceases to.  The moves of all files, added up in
order of time, tell how many files hold the triple; it enters the graph when that
number leaves zero and leaves the graph when it returns there.

Moves are appended and never rewritten.  They are also the stream's memory: what a file
held last, and how many files held a triple, are sums of earlier moves, read for the
files and triples of the batch only.  A batch that is run again after a stop finds what
it has written already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rdfloom.plans.inputs import TRIPLES_SQL, table, table_home
from rdfloom.sources.ntriples import VALID, parse_lines
from rdfloom.sources.store import completed_attempt, path_exists, run_stage

TERMS = ["s", "p", "o"]
_LOG = "changed_at timestamp, s string, p string, o string, change string"


def store_deliveries(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Write each delivery of ``lines`` that ``folder`` doesn't hold yet as a file of its own; a very large one as several."""
    name = F.concat(F.date_format("ingested_at", "yyyyMMddHHmmssSSSSSS"), F.lit("-"), F.left(F.sha2("file", 256), F.lit(24)))
    rows = lines.select("file", "ingested_at", "line", name.alias("delivery"))
    if path_exists(spark, folder):
        stored = spark.read.schema(rows.schema).parquet(folder).select("delivery").distinct()
        rows = rows.join(stored, "delivery", "left_anti")
        if rows.isEmpty():
            return
    rows.hint("rebalance", "delivery").write.mode("append").partitionBy("delivery").parquet(folder)


def file_moves(lines: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``(file, s, p, o, at, move)``: when each file of ``lines`` begins (1) or ceases (-1) to hold a triple.

    ``earlier`` has the moves up to now.
    """
    order = Window.partitionBy("file").orderBy("ingested_at")
    deliveries = lines.select("file", "ingested_at").distinct().select(
        "file", "ingested_at", F.row_number().over(order).alias("number"), F.lead("ingested_at").over(order).alias("next_at"))
    triples = parse_lines(lines).where(F.col("status") == VALID).select("file", "ingested_at", *TERMS).distinct()
    held = triples.join(deliveries, ["file", "ingested_at"])
    if earlier is not None:
        first = deliveries.where("number = 1").select("file", F.col("ingested_at").alias("next_at"))
        last = earlier.join(first.select("file"), "file", "left_semi").groupBy("file", *TERMS).agg(F.sum("move").alias("n")).where("n > 0")
        none = F.lit(None).cast(lines.schema["ingested_at"].dataType)
        held = held.unionByName(last.join(first, "file").select("file", none.alias("ingested_at"), *TERMS, F.lit(0).alias("number"), "next_at"))
    order = Window.partitionBy("file", *TERMS).orderBy("number")
    held = held.withColumn("gap_before", F.col("number") - F.lag("number").over(order)).withColumn("gap_after", F.lead("number").over(order) - F.col("number"))
    begins = F.when((F.col("number") > 0) & (F.coalesce("gap_before", F.lit(2)) > 1), F.struct(F.col("ingested_at").alias("at"), F.lit(1).alias("move")))
    ends = F.when(F.col("next_at").isNotNull() & (F.coalesce("gap_after", F.lit(2)) > 1), F.struct(F.col("next_at").alias("at"), F.lit(-1).alias("move")))
    return held.select("file", *TERMS, F.explode(F.array_compact(F.array(begins, ends))).alias("x")).select("file", *TERMS, "x.at", "x.move")


def graph_changes(moves: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``(changed_at, s, p, o, change)``: when triples enter the graph ('add') or leave it ('remove')."""
    steps = moves.groupBy(*TERMS, "at").agg(F.sum("move").alias("step")).where("step != 0")
    if earlier is not None:
        known = earlier.join(steps.select(*TERMS).distinct(), TERMS, "left_semi").groupBy(*TERMS).agg(F.sum("move").alias("step"))
        steps = steps.unionByName(known.where("step != 0").select(*TERMS, F.lit(None).cast(moves.schema["at"].dataType).alias("at"), "step"))
    order = Window.partitionBy(*TERMS).orderBy(F.asc_nulls_first("at")).rowsBetween(Window.unboundedPreceding, 0)
    after = steps.withColumn("after", F.sum("step").over(order))
    change = F.when(F.col("after") == F.col("step"), "add").when(F.col("after") == 0, "remove")
    return after.where("at is not null").select(F.col("at").alias("changed_at"), *TERMS, change.alias("change")).where("change is not null")


def _saved(spark: SparkSession, base: str, kind: str, batches: int) -> DataFrame | None:
    """What the first batches have written of a kind."""
    folders = [completed_attempt(spark, f"{base}/{kind}-{i}") for i in range(batches)]
    return spark.read.parquet(*folders) if folders else None


def apply_batch(lines: DataFrame, batch: int, base: str) -> None:
    """Append one batch's moves and changes.

    Deliveries of one time take effect together, so they must come in one batch, and
    none may be older than what has been applied.
    """
    spark = lines.sparkSession
    earlier, applied = _saved(spark, base, "moves", batch), _saved(spark, base, "applied", batch)
    new = lines.select("file", "ingested_at").distinct()
    if applied is not None and new.agg(F.min("ingested_at")).first()[0] <= applied.agg(F.max("ingested_at")).first()[0]:
        raise ValueError("a delivery came later than one that arrived after it")
    moves = run_stage(spark, f"{base}/moves-{batch}", lambda f: file_moves(lines, earlier).write.parquet(f))
    run_stage(spark, f"{base}/log-{batch}", lambda f: graph_changes(spark.read.parquet(moves), earlier).write.parquet(f))
    run_stage(spark, f"{base}/applied-{batch}", lambda f: new.write.parquet(f))


def follow_deliveries(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """Stream the deliveries stored in ``folder`` into the log under ``base`` and return the whole log.

    A later call goes on where the last one ended or was stopped.
    """
    schema = spark.read.parquet(folder).schema
    stream = spark.readStream.schema(schema).parquet(folder).drop("delivery").writeStream
    stream = stream.option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True)
    stream.foreachBatch(lambda lines, batch: apply_batch(lines, batch, base)).start().awaitTermination()
    batches = 0
    while completed_attempt(spark, f"{base}/log-{batches}"):
        batches += 1
    return _saved(spark, base, "log", batches)


def graph_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of the graph so far, for consumers that keep a copy of it."""
    base = table_home(spark, data_dir, "nt_lines") + "/changes"
    lines = table(spark, data_dir, "nt_lines")
    if lines.isEmpty():
        return spark.createDataFrame([], _LOG)
    store_deliveries(spark, lines, f"{base}/deliveries")
    return follow_deliveries(spark, f"{base}/deliveries", base).select("changed_at", *TERMS, "change")


GRAPH_CHANGE_LOG_SQL = TRIPLES_SQL + """,
D AS (SELECT file, ingested_at, lead(ingested_at) OVER (PARTITION BY file ORDER BY ingested_at) AS until
      FROM (SELECT DISTINCT file, ingested_at FROM nt_lines)),
H AS (SELECT DISTINCT s, p, o, ingested_at AS since, until FROM parsed_lines JOIN D USING (file, ingested_at) WHERE status = 'valid'),
X AS (SELECT s, p, o, since AS t FROM H UNION SELECT s, p, o, until FROM H WHERE until IS NOT NULL),
C AS (SELECT X.*, bool_or(since <= t AND (until IS NULL OR until > t)) AS now, bool_or(since < t AND (until IS NULL OR until >= t)) AS past
      FROM X JOIN H USING (s, p, o) GROUP BY ALL)
SELECT t AS changed_at, s, p, o, CASE WHEN now THEN 'add' ELSE 'remove' END AS change FROM C WHERE now <> past"""
