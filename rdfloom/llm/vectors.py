"""Near-duplicate vectors by random-hyperplane hashing.

Each of several tables gives a vector one bit for every random hyperplane: the
side on which it lies.  Vectors with equal bits in some table meet in a bucket
and are compared exactly.  A bucket is cut into blocks of bounded size, and
each pair of blocks is a group of its own, so a full bucket is the work of many
tasks.  A group returns sums and a spanning forest, never its pairs.

Equal vectors are compared once, as a class with a number of members.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.llm.components import components
from rdfloom.llm.tables import saved, table, with_columns

LEAST_COSINE = 0.9
#: Share of the pairs right at the least cosine that meet in some bucket; closer ones meet more often.
RECALL = 0.9995
#: Vectors that share a bucket by chance, on average, and most vectors of a block.
BUCKET, BLOCK = 400, 1_000


def plan(n: int, cosine: float = LEAST_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Numbers of tables and of bits in each, for ``n`` vectors."""
    bits = max(1, round(math.log2(max(n, 2) / BUCKET)))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet))), bits


def _codes(tables: int, bits: int):
    @F.arrow_udf("array<bigint>")
    def codes(vectors: pa.Array) -> pa.Array:
        """The bits of each table as a number; null for vectors that link with nothing."""
        out: list = [None] * len(vectors)
        by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
        for i, v in enumerate(vectors):
            if v.is_valid and len(v.values) and not v.values.null_count:
                x = np.asarray(v.values, float)
                if np.isfinite(x).all() and x.any():
                    by_size.setdefault(len(x), []).append((i, x / np.abs(x).max()))
        for size, found in by_size.items():
            planes = np.random.default_rng(size).standard_normal((size, tables * bits))
            side = (np.stack([x for _, x in found]) @ planes > 0).reshape(len(found), tables, bits)
            for (i, _), code in zip(found, side @ (1 << np.arange(bits)), strict=True):
                out[i] = code
        return pa.array(out, pa.list_(pa.int64()))

    return codes.asNondeterministic()


def _compare(least: float):
    def compare(group: pa.Table) -> pa.Table:
        """Links between two blocks of a bucket, or within one.

        A pair counts only in the first table in which it meets.
        """
        at, i, j = (group[c][0].as_py() for c in ("at", "i", "j"))
        ids, number, block = (group[c].to_numpy() for c in ("id", "n", "block"))
        codes = np.stack(group["codes"].to_numpy())
        x = np.stack(group["embedding"].to_numpy()).astype(float)
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        a, b = np.nonzero(x[left] @ x[right].T >= least)
        a, b = left[a], right[b]
        new = a < b if i == j else np.ones(len(a), bool)
        for t in range(at):
            new &= codes[a, t] != codes[b, t]
        a, b = a[new], b[new]
        links = np.bincount(a, number[b], len(ids)) + np.bincount(b, number[a], len(ids))
        root = ids.copy()
        while True:
            low = np.minimum(root[a], root[b])
            after = root.copy()
            np.minimum.at(after, a, low)
            np.minimum.at(after, b, low)
            if (after == root).all():
                break
            root = after
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "root": root[some]})

    return compare


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE, recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """Link the rows of ``vectors(vec_id, embedding)`` whose cosine is ``least`` or more.

    Adds ``n_links`` (other rows linked directly, equal ones included) and
    ``component_id`` (the smallest id reachable by links).  A vector that is
    null, empty or zero, or that holds a null or non-finite number, links with
    nothing, nor does one without an id or of another length.  Every row gives
    one row; columns of these names are replaced.
    """
    classes = vectors.where("vec_id is not null and embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"))
    # Ids may repeat; the first row that has a class's id stands for it.
    tables, bits = plan(vectors.count(), least, recall)
    coded = saved(classes.withColumn("codes", _codes(tables, bits)("embedding")).where("codes is not null"), "vector-codes")
    dealt = coded.select("*", F.posexplode("codes").alias("at", "code"))
    key = ["at", "code", "size"]
    dealt = dealt.withColumn("size", F.size("embedding"))
    full = dealt.groupBy(key).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    mine = F.pmod(F.xxhash64("id", "embedding"), F.col("blocks")).cast("int")
    pairs = dealt.join(full, key).withColumn("block", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    found = saved(pairs.groupBy(*key, "i", "j").applyInArrow(_compare(least), "id bigint, links bigint, root bigint"), "vector-links")
    number = found.groupBy("id").agg(F.sum("links").alias("links"))
    group = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = (coded.select("embedding", "id", "n").join(number, "id", "left")
             .join(group.withColumnRenamed("node", "id"), "id", "left")
             .select(F.col("embedding").alias("_same"), F.struct("id", "n", "links", "component").alias("_class")))
    joined = vectors.join(known, (vectors["embedding"] == known["_same"]) & vectors["vec_id"].isNotNull(), "left")
    linked = F.col("_class").isNotNull()
    return with_columns(joined, {
        "n_links": F.when(linked, F.col("_class.n") - 1 + F.coalesce("_class.links", F.lit(0))).otherwise(F.lit(0)),
        "component_id": F.when(linked, F.coalesce("_class.component", "_class.id")).otherwise(F.col("vec_id")),
    }).drop("_same", "_class")


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings; the first of each group is kept."""
    found = link_vectors(table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
