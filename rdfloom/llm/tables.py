"""Input tables and intermediate tables of the corpus jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Rows and bytes of a batch that goes to Python.  A row can hold a long text or all its shingles.
_BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "4194304"}


def small_batches(spark: SparkSession) -> None:
    """Have the session send rows to Python in small batches, unless it was told a size."""
    for name, value in _BATCH.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a dataset folder."""
    small_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, from ``spark.checkpoint.dir``.

    Where it is unset, a temporary folder serves a local session; a cluster
    has no folder that would do, so the job stops with an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="corpus-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def saved(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back.

    This cuts the lineage: what follows doesn't depend on executors that may
    be lost.  The shuffle files of the written plan are then of no use, and
    Spark removes them at once.
    """
    spark = df.sparkSession
    small_batches(spark)
    path = f"{shared_folder(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def with_columns(df: DataFrame, columns: dict) -> DataFrame:
    """``df`` with ``columns`` last; they take the place of columns whose names differ in case only."""
    taken = {c.lower() for c in columns}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken],
                     *[v.alias(k) for k, v in columns.items()])
