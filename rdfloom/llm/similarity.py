"""Texts that share most of their word shingles, by partition signatures.

A text's features are its distinct runs of five words.  Texts are compared
within bands of set size.  Each band cuts the domain of all features into more
cells than two similar sets can differ in, so they agree on some cell whole.
The features of a text that fall into one cell make one signature.  Texts meet
if they share a signature, and are then compared by their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from rdfloom.llm.components import components
from rdfloom.llm.tables import saved, table, with_columns
from rdfloom.llm.words import SPACED, Words, each_text, mixed, runs, slices, words

SHINGLE = 5
#: Least similarity, as 100 times the intersection against 100 times the union.
LEAST = 80
#: Ratio of the largest to the smallest set size of a band.
BAND = 1.5
#: Signatures of a text in one band.  Sets of up to some 170 shingles have fewer cells, and all of them
#: count.  A larger set gives this many of its cells: two sets that differ as much as allowed miss each
#: other in all of them with a probability below 1e-9.
CELLS = 48
#: Most sets of a block that are compared with each other at once.
BLOCK = 400
#: Hubs that a set is grouped by.
GROUPS = 8
_FEATURES_AT_ONCE = 4_096


def shingle_sets(w: Words, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, in order; all words of a shorter text make one."""
    hashes, whole = runs(w.hashes, size), each_text(w)
    for first, last, text in zip(w.first[:-1].tolist(), w.first[1:].tolist(), whole, strict=True):
        if last - first >= size:
            yield np.unique(hashes[first:last - size + 1])
        else:
            yield np.array([text] if last > first else [], np.uint64)


def _bands() -> np.ndarray:
    """Smallest set size of each band."""
    low = [1]
    while low[-1] < 1 << 40:
        low.append(max(low[-1] + 1, int(low[-1] * BAND)))
    return np.array(low)


_LOW = _bands()


def signatures(found: np.ndarray) -> np.ndarray:
    """The signatures of one set, in its own band and in the next if a similar set may lie there."""
    out = []
    first = int(np.searchsorted(_LOW, len(found), "right")) - 1
    for band in (first, first + 1):
        if len(found) * 100 < LEAST * _LOW[band]:
            break
        differ = int(2 * (_LOW[band + 1] - 1) * (100 - LEAST) // (100 + LEAST))
        spare = 1 + differ // 8
        cells = differ + spare
        # Similar sets agree on `spare` cells.  If so many are empty in a set, they may be just those:
        # it then adds the signatures of another partition.  The set with fewer empty cells decides.
        for partition in range(64):
            seed = np.uint64(band * 64 + partition)
            spread = mixed(found ^ mixed(seed + np.uint64(1)))
            total = np.zeros(cells, np.uint64)
            np.add.at(total, (spread >> np.uint64(33)) % np.uint64(cells), mixed(spread))
            used = np.flatnonzero(total[:CELLS])
            out.append(mixed(total[used] + mixed(used.astype(np.uint64) + (seed << np.uint64(32)))))
            if cells > CELLS or np.count_nonzero(total) > cells - spare:
                break
    return np.concatenate(out)


def _described():
    @F.arrow_udf("struct<n:bigint,set_key:bigint,signatures:array<bigint>>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            n, keys, lists = [], [], []
            for part in slices(texts):
                for found in shingle_sets(words(part, SPACED)):
                    n.append(len(found))
                    keys.append(mixed(mixed(found).sum(dtype=np.uint64) + np.uint64(len(found))))
                    lists.append(signatures(found) if len(found) else found)
            ends = np.cumsum([0, *map(len, lists)])
            flat = np.concatenate([np.empty(0, np.uint64), *lists]).view(np.int64)
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                ["n", "set_key", "signatures"])

    return describe.asNondeterministic()


def _sets():
    @F.arrow_udf("array<bigint>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            lists = [x for part in slices(texts) for x in shingle_sets(words(part, SPACED))]
            flat = np.concatenate([np.empty(0, np.uint64), *lists]).view(np.int64)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, lists)]), pa.int32()), pa.array(flat))

    return sets.asNondeterministic()


@F.arrow_udf(BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two sets share enough of their union."""
    out = []
    for a, b in zip(left, right, strict=True):
        a, b = np.asarray(a.values), np.asarray(b.values)
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(100 * both >= LEAST * (len(a) + len(b) - both))
    return pa.array(out, pa.bool_())


def _all_pairs(group: pa.Table) -> pa.Table:
    """Similar pairs between two blocks of sets, or within one, as links of each set to the first of its group."""
    i, j = group["i"][0].as_py(), group["j"][0].as_py()
    keys, block = group["set_key"].to_numpy(), group["block"].to_numpy()
    sizes = np.asarray(pc.list_value_length(group["features"]).combine_chunks(), np.int64)
    owner = np.repeat(np.arange(len(keys)), sizes)
    _, feature = np.unique(np.asarray(pc.list_flatten(group["features"]).combine_chunks()), return_inverse=True)
    both = np.zeros((len(keys), len(keys)), np.float32)
    order = np.argsort(feature, kind="stable")
    feature, owner = feature[order], owner[order]
    for low in range(0, int(feature[-1]) + 1, _FEATURES_AT_ONCE) if len(feature) else ():
        some = np.arange(*np.searchsorted(feature, (low, low + _FEATURES_AT_ONCE)))
        part = np.zeros((len(keys), _FEATURES_AT_ONCE), np.float32)
        part[owner[some], feature[some] - low] = 1
        both += part @ part.T
    a, b = np.nonzero(100 * both >= LEAST * (sizes[:, None] + sizes[None, :] - both))
    apart = (a != b) & (block[a] == i) & (block[b] == j)
    a, b = a[apart], b[apart]
    root = np.arange(len(keys))
    while True:
        after = root.copy()
        np.minimum.at(after, a, root[b])
        np.minimum.at(after, b, root[a])
        if (after == root).all():
            break
        root = after
    linked = np.flatnonzero(root != np.arange(len(keys)))
    return pa.table({"a": keys[linked], "b": keys[root[linked]]})


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` of set keys whose sets are similar."""
    left = pairs.join(sets.select(F.col("set_key").alias("a"), F.col("features").alias("x")), "a")
    both = left.join(sets.select(F.col("set_key").alias("b"), F.col("features").alias("y")), "b")
    return saved(both.withColumn("same", _similar("x", "y")).select("a", "b", "same"), "similar-pairs").where("same").drop("same")


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all similar sets among ``members(signature, set_key)`` of one signature.

    First, each set is compared with its signature's hub, the member that meets
    the most others.  Most groups of copies are connected after that.  What
    isn't is compared in full: sets that often meet the same hub in blocks of
    bounded size, all others pair by pair.
    """
    size = members.groupBy("signature").agg(F.count("*").alias("size")).where("size > 1")
    met = saved(members.join(size, "signature"), "signature-members")
    degree = met.groupBy("set_key").agg(F.sum("size").alias("degree"))
    hubs = met.join(degree, "set_key").groupBy("signature").agg(F.max_by("set_key", F.struct("degree", "set_key")).alias("hub"))
    met = saved(met.join(hubs, "signature"), "signature-members")
    first = _verified(met.where("set_key != hub").select(F.col("set_key").alias("a"), F.col("hub").alias("b")).distinct(), sets)

    often = met.groupBy("set_key", "hub").count().groupBy("set_key").agg(F.sort_array(F.collect_list(F.struct("count", "hub")), asc=False).alias("hubs"))
    group = often.select("set_key", F.slice("hubs.hub", 1, GROUPS).alias("groups"))
    joined = components(first).withColumnRenamed("node", "set_key")
    known = met.join(group, "set_key").join(joined, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    known = saved(known, "signature-members")
    open_ = known.groupBy("signature").agg((F.min("component") < F.max("component")).alias("open")).where("open").drop("open")
    left = saved(known.where("size > 2").join(open_, "signature"), "signature-members")

    alone = left.select("set_key", F.explode("groups").alias("group")).distinct()
    blocks = alone.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    dealt = alone.join(blocks, "group").join(sets, "set_key").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("group", "set_key", "features", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    second = saved(dealt.groupBy("group", "i", "j").applyInArrow(_all_pairs, "a bigint, b bigint"), "similar-pairs")

    x, y = left.where("set_key != hub").alias("x"), left.where("set_key != hub").alias("y")
    apart = x.join(y, F.expr("x.signature = y.signature and x.component < y.component and not arrays_overlap(x.groups, y.groups)"))
    third = _verified(apart.select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")).distinct(), sets)
    return first.unionByName(second).unionByName(third)


def link_texts(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` whose texts are similar.

    Adds ``n_shingles`` (size of the text's set) and ``component_id`` (smallest
    ``doc_id`` that links lead to).  Texts with equal sets are linked and
    compared once.  A text that is null or has no words has an empty set and
    links with nothing.  Every row gives one row, repeated ones too; a row
    without an id can link others but has no say in their ``component_id``.
    Columns of these names are replaced.
    """
    keyed = docs.withColumn("_key", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    described = saved(keyed.select("doc_id", "_key", _described()("text").alias("d")).select("doc_id", "_key", "d.*"), "shingle-sets")
    members = saved(described.select(F.explode("signatures").alias("signature"), "set_key").distinct(), "signatures")
    shared = members.groupBy("signature").agg(F.count("*").alias("n")).where("n > 1")
    met = members.join(shared, "signature").select("set_key").distinct()
    one = described.join(met, "set_key").groupBy("set_key").agg(F.min("_key").alias("_key"))
    texts = keyed.groupBy("_key").agg(F.first("text").alias("text"))
    sets = saved(one.join(texts, "_key").select("set_key", _sets()("text").alias("features")), "shingle-features")
    linked = components(_links(members, sets)).withColumnRenamed("node", "set_key")
    rows = described.where("n > 0").select("doc_id", "_key", "set_key", "n").join(linked, "set_key", "left")
    rows = saved(rows.withColumn("component", F.coalesce("component", "set_key")).drop("set_key"), "similar-texts")
    least = rows.groupBy("component").agg(F.min("doc_id").alias("least"))
    found = rows.select("_key", "n", "component").distinct().join(least, "component").select("_key", F.struct("n", "least").alias("_found"))
    joined = keyed.join(found, "_key", "left")
    return with_columns(joined, {
        "n_shingles": F.coalesce("_found.n", F.lit(0).cast("bigint")),
        "component_id": F.when(F.col("_found").isNull(), F.col("doc_id")).otherwise(F.col("_found.least")),
    }).drop("_key", "_found")


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group of similar texts: the row with the smallest id; columns stay as they are."""
    found = link_texts(docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), "doc_id", "text"))
    first = found.where(F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id")))
    return first.dropDuplicates(["doc_id", "text"]).select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return link_texts(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "n_shingles", "component_id")
