"""Shards of bounded size, by extendible hashing.

A row's place is a string of hash bits.  A shard is a bit prefix; one that
exceeds the byte limit is split on its next bit, and only that one.  Sizes are
first summed in cells, some bits finer than the shards, so the splitting works
on a small table.  Cells that are still too large, as under a very common key,
are summed anew with more bits.

The first bits come from the key, so equal keys stay together as long as they
fit in one shard.  The later ones come from the row itself.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.llm.tables import saved, shared_folder, table, with_columns

SHARD_BYTES = 128 << 20
_KEY_BITS, _ROW_BITS = 40, 64
#: Bits by which a cell is finer than the average shard.
_FINER = 5


def _bits(hash_: Column, n: int) -> Column:
    return F.substring(F.lpad(F.bin(hash_), 64, "0"), 1, n)


def _split(cells: DataFrame, above: int, depth: int, limit: int) -> DataFrame:
    """The shard of each ``cells(cell, bytes, rows)``: the shortest prefix that fits, longer than ``above`` bits.

    It is null for a cell that doesn't fit and can be split further.
    """
    prefixes = cells.select("cell", "bytes", "rows", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("depth"))
    prefixes = prefixes.withColumn("shard", F.expr("left(cell, depth)"))
    size = prefixes.groupBy("shard", "depth").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
    last = depth == _KEY_BITS + _ROW_BITS
    fits = size.where((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | F.lit(last) & (F.col("depth") == depth))
    first = prefixes.join(fits, ["shard", "depth"]).groupBy("cell").agg(F.min_by(F.struct("shard", "shard_bytes"), "depth").alias("found"))
    return cells.select("cell").join(first, "cell", "left").select(F.col("cell").alias("_cell"), "found")


def shard(rows: DataFrame, key: str, size: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Deal ``rows`` out to shards of at most ``limit`` bytes, by the columns ``key`` and ``size``.

    Adds ``shard`` (its bit prefix, empty if one shard holds everything) and
    ``shard_bytes``.  Only a row that is larger than the limit itself makes a
    larger shard, alone.  A null key is a key like any other, a null size is 0.
    Every row gives one row; columns of these names are replaced.
    """
    whole = F.concat(_bits(F.xxhash64(key), _KEY_BITS), _bits(F.xxhash64(F.monotonically_increasing_id()), _ROW_BITS))
    placed = saved(rows.withColumn("_bits", whole), "rows-to-shard")  # row numbers are fixed from here on
    bytes_ = F.coalesce(F.col(f"`{size}`").cast("bigint"), F.lit(0))
    total = placed.agg(F.sum(bytes_)).first()[0] or 0
    depth = min(_KEY_BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + _FINER)
    above, left, found = 0, placed, None
    while True:
        cell = F.expr(f"left(_bits, {depth})")
        cells = left.groupBy(cell.alias("cell")).agg(F.sum(bytes_).alias("bytes"), F.count("*").alias("rows"))
        cells = saved(_split(cells, above, depth, limit), "shard-cells")
        joined = left.withColumn("_cell", cell).join(cells.withColumnRenamed("found", "_found"), "_cell").drop("_cell")
        done = joined.where("_found is not null")
        found = done if found is None else found.unionByName(done)
        if cells.where("found is null").isEmpty():
            return with_columns(found, {c: F.col(f"_found.{c}") for c in ("shard", "shard_bytes")}).drop("_bits", "_found")
        left = saved(joined.where("_found is null").drop("_found"), "rows-to-shard")
        above, depth = depth + 1, min(_KEY_BITS + _ROW_BITS, max(depth, _KEY_BITS) + 16)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the result of ``shard`` with one folder for each shard, and return it read back, without ``shard_bytes``."""
    rows = with_columns(sharded.drop("shard_bytes"), {"shard": F.col("shard")})
    rows.repartition("shard").write.option("compression", "zstd").partitionBy("shard").parquet(path)
    found = sharded.sparkSession.read.schema(rows.schema).parquet(path)
    return with_columns(found, {"shard": F.coalesce("shard", F.lit(""))})  # an empty folder name is read as null


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in shards; the shard of each, the bytes of its text and those of the shard, as written."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    docs = with_columns(table(spark, data_dir, "documents"), {"n_bytes": size})
    path = f"{shared_folder(spark)}/corpus/document-shards-{uuid.uuid4().hex}"
    written = write_shards(shard(docs, "doc_id", "n_bytes").drop("n_bytes"), path).select("doc_id", size.alias("n_bytes"), "shard")
    total = saved(written.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes")), "shard-sizes")
    return written.join(total, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes")
