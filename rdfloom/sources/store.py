"""Saved tables: write once, reuse on the next run.

Jobs persist their outputs as Parquet so that a later step, or a later run,
reads them instead of recomputing.  A stage counts as done when its folder has
Spark's ``_SUCCESS`` marker.  A folder left behind by a failed run is never
deleted or overwritten: the next attempt writes to a fresh sibling
(``attempt-1``, ``attempt-2``, ...) and readers take the first complete one.

Derived tables of an input are kept under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster must name shared storage; without
it, jobs stop with an error there.  A local session falls back to a folder under
its SQL warehouse, registered as the checkpoint folder so that iterative jobs can
cut their lineage too.  The session setting ``rdfloom.namespace`` keeps the tables of one run apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# Version of the saved-table formats; bumped when a stage's meaning changes so
# that tables written by an older release are not reused.
FORMAT_VERSION = "v4"
# Optional session setting that keeps one run's saved tables apart from others.
NAMESPACE_CONF = "rdfloom.namespace"


def workspace(spark: SparkSession) -> str:
    """Root folder for saved derived tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.getCheckpointDir():
        # Spark adds a folder of its own for each session: its parent is the one that was set.
        root = spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_rdfloom_work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    namespace = spark.conf.get(NAMESPACE_CONF, None)
    base = root.rstrip("/") + f"/rdfloom-{FORMAT_VERSION}"
    return f"{base}/{namespace}" if namespace else base


def stored(df: DataFrame) -> tuple[DataFrame, int]:
    """Write a table of one step as Parquet beside the checkpoints; returns (table, rows)."""
    spark = df.sparkSession
    workspace(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/round-{uuid4().hex}"
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder), int(obs.get["rows"])


# Rows of a large table that one task takes in a shuffle.
ROWS_PER_TASK = 250_000


def tasks_for(df: DataFrame) -> int:
    """In how many tasks to shuffle the rows of a saved table, so that a task's memory does not grow with the table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` (resolved by Spark)."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException:
        return False


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Short digest naming the exact input files of ``paths``.

    Each file is named with its length and modification time (file metadata
    only; contents are not read), so an added, removed or rewritten file
    gives a new fingerprint.  One row comes back, however many files there are.
    """
    digest = F.xxhash64("path", "length", "modificationTime")
    parts = []
    for p in paths:
        files = spark.read.format("binaryFile").load(p).agg(F.count("*"), F.bit_xor(digest), F.sum(F.pmod(digest, F.lit(1 << 40))))
        parts.append("|".join(map(str, (p, *files.first()))))
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()[:20]


def completed_attempt(spark: SparkSession, base: str) -> str | None:
    """Folder of the first complete attempt of a stage, or None."""
    for n in count():
        attempt = f"{base}/attempt-{n}"
        if path_exists(spark, attempt + "/_SUCCESS"):
            return attempt
        if not path_exists(spark, attempt):
            return None


def run_stage(spark: SparkSession, base: str, write: Callable[[str], None]) -> str:
    """Run ``write(folder)`` unless the stage at ``base`` is already complete.

    Returns the folder holding the stage's output.
    """
    for n in count():
        attempt = f"{base}/attempt-{n}"
        if path_exists(spark, attempt + "/_SUCCESS"):
            return attempt
        if not path_exists(spark, attempt):
            try:
                write(attempt)
            except AnalysisException as err:
                # Another run started the same attempt first: use its output
                # once complete, else move on to the next attempt.
                if "PATH_ALREADY_EXISTS" not in str(err) and "already exists" not in str(err):
                    raise
                if path_exists(spark, attempt + "/_SUCCESS"):
                    return attempt
                continue
            return attempt


def saved_parquet(spark: SparkSession, base: str, build: Callable[[], DataFrame],
                  prepare: Callable[[DataFrame], DataFrame] | None = None,
                  schema: StructType | str | None = None) -> DataFrame:
    """Write ``build()`` as Parquet under ``base`` once and return it read back."""

    def write(folder: str) -> None:
        df = build()
        if prepare is not None:
            df = prepare(df)
        df.write.mode("errorifexists").parquet(folder)

    folder = run_stage(spark, base, write)
    return (spark.read.schema(schema) if schema else spark.read).parquet(folder)
