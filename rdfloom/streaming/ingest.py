"""Incremental ingest of N-Triples deliveries.

New files of ``nt_lines`` are picked up by a Structured Streaming file source.
Exactly-once results come from the streaming checkpoints (file sinks commit
each micro-batch once) and from keyed state for deduplication, so a query
stopped at any point resumes from its last committed batch without losing or
repeating rows.  The state is kept in RocksDB: it lies on disk, and a batch
changes only the keys that it brings.

Re-delivered files are handled as versions: every delivery's triples are kept
in an append-only table, and the current triple set takes, for each file, only
its latest delivery.  Nothing is ever deleted or rewritten in place.
"""

from __future__ import annotations

import os

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rdfloom.functions.terms import RDF_TYPE, triple_digest
from rdfloom.operators import layout as lay
from rdfloom.plans.inputs import TRIPLES_SQL, rejected_lines, table, table_home, table_path
from rdfloom.plans.layout import placement_sql
from rdfloom.sources.layout import read_layout, with_keys, write_layout
from rdfloom.sources.ntriples import VALID, parse_lines
from rdfloom.sources.store import completed_attempt, fingerprint, run_stage, saved_parquet, tasks_for

INDEX_TABLE = "manual_class_index"

# Every batch commits the state of every partition, so small files share one.
BATCH_SIZE = 1 << 30
_STORE = "spark.sql.streaming.stateStore."
STATE_SETTINGS = {
    _STORE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    _STORE + "rocksdb.boundedMemoryUsage": "true",
    _STORE + "rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys would look each one up once more.
    _STORE + "rocksdb.trackTotalNumberOfRows": "false",
}


def line_stream(spark: SparkSession, path: str) -> DataFrame:
    """A streaming DataFrame over the Parquet table at ``path`` (a folder or one file)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_SIZE)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]) and not path.endswith("/"):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query over everything available, with its state in RocksDB."""
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    try:
        for k, v in STATE_SETTINGS.items():
            spark.conf.set(k, v)
        return writer.trigger(availableNow=True).start()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _finish(*queries: StreamingQuery) -> None:
    """Wait for streaming queries; if one fails, the others still end first."""
    failed = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as err:
            failed.append(err)
    if failed:
        raise failed[0]


def new_triples(parsed: DataFrame) -> DataFrame:
    """The distinct triples of a stream of parsed lines.

    The state holds a digest of each triple instead of its terms, so that it
    stays small however long the literals are.
    """
    triples = parsed.where(F.col("status") == VALID).select("s", "p", "o", triple_digest().alias("digest"))
    return triples.dropDuplicates(["digest"]).select("s", "p", "o")


def start_triple_stream(spark: SparkSession, lines_path: str, out: str) -> None:
    """Run the ingest of all available lines into ``out``/triples and ``out``/quarantine.

    Two streaming queries over the same source, side by side: distinct valid triples
    (deduplicated with keyed state, appended to a Parquet sink) and rejected
    lines (deduplicated on file, line number and arrival time).
    """
    parsed = parse_lines(line_stream(spark, lines_path))
    triples = _start(spark, (
        new_triples(parsed).writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoints/triples")
        .option("path", f"{out}/triples").outputMode("append")
    ))
    rejected = _start(spark, (
        rejected_lines(parsed).writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoints/quarantine")
        .option("path", f"{out}/quarantine").outputMode("append")
    ))
    _finish(triples, rejected)


def stream_load_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest of the instance lines; returns the accumulated distinct triples."""
    out = table_home(spark, data_dir, "nt_lines") + "/stream_ingest"
    start_triple_stream(spark, table_path(data_dir, "nt_lines"), out)
    return spark.read.schema("s string, p string, o string").parquet(f"{out}/triples")


def class_size_snapshots(batch: DataFrame, epoch_id: int, out: str) -> None:
    """Append the complete per-class counts of a micro-batch, tagged with its epoch.

    A batch replayed after a failure appends the same rows again; readers
    take the newest epoch and drop exact repeats, so replays are harmless.
    """
    batch.withColumn("epoch", F.lit(epoch_id).cast("bigint")).repartition(1).write.mode("append").parquet(out)


def stream_class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class entity counts kept current as files arrive (streaming, stateful).

    Type pairs are deduplicated with keyed state, counted per class in a
    stateful aggregation, and each micro-batch writes the complete counts as
    a snapshot; the result is the latest snapshot.
    """
    out = table_home(spark, data_dir, "nt_lines") + "/stream_class_sizes"
    parsed = parse_lines(line_stream(spark, table_path(data_dir, "nt_lines")))
    pairs = parsed.where((F.col("status") == VALID) & (F.col("p") == F.lit(RDF_TYPE))).select(
        F.col("s").alias("term"), F.col("o").alias("class")
    ).dropDuplicates(["term", "class"])
    counts = pairs.groupBy("class").agg(F.count(F.lit(1)).alias("n_entities"))
    _finish(_start(spark, (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(lambda df, epoch: class_size_snapshots(df, epoch, f"{out}/snapshots"))
    )))
    snaps = spark.read.parquet(f"{out}/snapshots")
    last = snaps.agg(F.max("epoch").alias("epoch"))
    return snaps.join(last, "epoch").select("class", F.col("n_entities").cast("bigint")).distinct()


def delivery_triples(lines: DataFrame) -> DataFrame:
    """Distinct ``(file, ingested_at, s, p, o)``: the triples of every delivery of every file."""
    return (
        parse_lines(lines).where(F.col("status") == VALID)
        .select("file", "ingested_at", "s", "p", "o")
        .repartition(tasks_for(lines), "s", "p", "o").distinct()
    )


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """``(file, ingested_at)`` of the latest delivery of each file."""
    return lines.groupBy("file").agg(F.max("ingested_at").alias("ingested_at"))


def saved_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-only table of each delivery's triples, merged delivery by delivery.

    Batch ``n`` holds the triples of the deliveries first seen by run ``n``
    and a list of those deliveries.  A run parses only the lines of
    deliveries no list names yet (a semi-join on file and arrival time), so
    the work of a run grows with what arrived, not with the whole table.
    Batches are written before their lists; a batch whose list is missing is
    redone by the next run, and readers drop the repeats.
    """
    base = table_home(spark, data_dir, "nt_lines") + "/deliveries"
    lines = table(spark, data_dir, "nt_lines")
    arrived = lines.select("file", "ingested_at").distinct()
    n = _count_complete(spark, f"{base}/batch-")
    lists = [completed_attempt(spark, f"{base}/list-{i}") for i in range(n)]
    seen = [spark.read.parquet(f) for f in lists if f is not None]
    pending = arrived
    for s in seen:
        pending = pending.join(s, ["file", "ingested_at"], "left_anti")
    if n == 0 or not pending.isEmpty():
        todo = pending.checkpoint(eager=True)
        # The list of deliveries goes to the lines: a delivery can be too large for one task.
        fresh = lines.join(F.broadcast(todo), ["file", "ingested_at"], "left_semi")
        run_stage(spark, f"{base}/batch-{n}", lambda f: delivery_triples(fresh).write.parquet(f))
        saved_parquet(spark, f"{base}/list-{n}", lambda: todo.coalesce(1))
        n += 1
    batches = [spark.read.parquet(completed_attempt(spark, f"{base}/batch-{i}")) for i in range(n)]
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def latest_delivery_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The triple set when each re-delivered file replaces its earlier deliveries."""
    deliveries = saved_deliveries(spark, data_dir)
    latest = latest_deliveries(table(spark, data_dir, "nt_lines"))
    return deliveries.join(F.broadcast(latest), ["file", "ingested_at"], "left_semi").select("s", "p", "o").repartition(tasks_for(deliveries), "s", "p", "o").distinct()


def incremental_layout_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the cluster layout current as corrected files arrive.

    Versions of the layout are written by slice.  Each run applies the
    deliveries not applied yet, in arrival order: a later delivery of a file
    replaces its earlier ones, so applying them together gives the same rows
    as applying them one by one.  Placement is computed for the resulting
    triple set and compared slice by slice with the newest layout version;
    only slices whose rows changed are written, to a new version folder with a
    manifest of those slices, and the applied deliveries are recorded.  A run
    after a stop resumes from the last recorded delivery; a run with nothing
    new to apply returns the current layout without recomputing it.
    """
    # Kept per input location, and per version of the class index.
    index_digest = fingerprint(spark, table_path(data_dir, INDEX_TABLE))
    base = table_home(spark, data_dir, "nt_lines", INDEX_TABLE) + f"/layout_versions-{index_digest}"
    keys = ["s", "p", "o", "cluster", "is_primary"]
    deliveries = table(spark, data_dir, "nt_lines").select("file", "ingested_at").distinct()
    version = _count_complete(spark, f"{base}/v")
    n_applied = _count_complete(spark, f"{base}/applied-")
    if version > 0 and n_applied > 0:
        applied = spark.read.parquet(completed_attempt(spark, f"{base}/applied-{n_applied - 1}"))
        if deliveries.exceptAll(applied).isEmpty():
            return layout_view(spark, base, version).select(*keys)

    index = table(spark, data_dir, INDEX_TABLE).select("class", F.col("cluster").cast("int").alias("cluster")).distinct()
    k = lay.class_index(index)[1]
    current = lay.place_triples(latest_delivery_triples(spark, data_dir), index, k)
    delivered = saved_deliveries(spark, data_dir)
    current = with_keys(current, delivered)
    if version == 0:
        run_stage(spark, f"{base}/v0", lambda f: write_layout(current.drop("p_key"), f, triples=delivered))
        version = 1
    else:
        previous = layout_view(spark, base, version)
        changed = (
            current.select(*keys, "p_key").exceptAll(previous.select(*keys, "p_key"))
            .unionByName(previous.select(*keys, "p_key").exceptAll(current.select(*keys, "p_key")))
            .select("cluster", "p_key").distinct()
        )
        if not changed.isEmpty():
            rows = current.join(changed, ["cluster", "p_key"], "left_semi").drop("p_key")
            # Data first, manifest second: a version without its manifest owns
            # no slice, so a stop between the two leaves the layout as it was.
            run_stage(spark, f"{base}/v{version}", lambda f: write_layout(rows, f, triples=delivered))
            saved_parquet(spark, f"{base}/manifest-v{version}", lambda: changed.coalesce(1))
            version += 1
    saved_parquet(spark, f"{base}/applied-{n_applied}", lambda: deliveries.coalesce(1))
    return layout_view(spark, base, version).select(*keys)


def _count_complete(spark: SparkSession, prefix: str) -> int:
    """Number of consecutive complete stages ``prefix0``, ``prefix1``, ..."""
    n = 0
    while completed_attempt(spark, f"{prefix}{n}") is not None:
        n += 1
    return n


def layout_view(spark: SparkSession, base: str, n_versions: int) -> DataFrame:
    """Each slice from the newest of the first ``n_versions`` versions that rewrote it.

    Version 0 holds every slice; the manifest of version ``v`` lists the
    slices it rewrote, so a slice emptied by a correction reads as empty.
    """
    rows = []
    owners = []
    for v in range(n_versions):
        folder = completed_attempt(spark, f"{base}/v{v}")
        if folder is None:
            continue
        data = read_layout(spark, folder).withColumn("version", F.lit(v))
        rows.append(data)
        if v == 0:
            owners.append(data.select("cluster", "p_key").distinct().withColumn("version", F.lit(v)))
        else:
            manifest = completed_attempt(spark, f"{base}/manifest-v{v}")
            if manifest is not None:
                owners.append(spark.read.parquet(manifest).withColumn("version", F.lit(v)))
    allv = rows[0]
    for f in rows[1:]:
        allv = allv.unionByName(f)
    owner = owners[0]
    for f in owners[1:]:
        owner = owner.unionByName(f)
    newest = owner.groupBy("cluster", "p_key").agg(F.max("version").alias("version"))
    return allv.join(newest, ["cluster", "p_key", "version"], "left_semi").drop("version")


STREAM_LOAD_TRIPLES_SQL = TRIPLES_SQL + "SELECT s, p, o FROM T"

STREAM_CLASS_SIZES_SQL = TRIPLES_SQL + """
SELECT o AS class, count(DISTINCT s) AS n_entities FROM T
WHERE p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' GROUP BY o"""

LATEST_DELIVERY_TRIPLES_SQL = TRIPLES_SQL + """
SELECT DISTINCT s, p, o FROM parsed_lines l
WHERE status = 'valid' AND ingested_at = (SELECT max(ingested_at) FROM nt_lines n WHERE n.file = l.file)"""

INCREMENTAL_LAYOUT_UPSERT_SQL = TRIPLES_SQL + """, TL AS (
  SELECT DISTINCT s, p, o FROM parsed_lines l
  WHERE status = 'valid' AND ingested_at = (SELECT max(ingested_at) FROM nt_lines n WHERE n.file = l.file))
""" + placement_sql("TL")
