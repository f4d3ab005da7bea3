"""Exact copies of texts, found in an index of the texts known so far.

The index holds the digest of every distinct text, in parts of bounded size.  A
part is a list of segments, one for each delivery that brought new texts.  A
segment numbers its digests by a minimal perfect hash: in each level, a digest
takes the bit that no other one falls on, and the rest go on to the next level;
the rank of the bit is the digest's slot.  A slot holds the full digest, the id of
the row that stays and the number of rows.

A text that the index doesn't know can still fall on a slot, so its digest is
compared byte by byte with the one there.  Texts that no segment holds are grouped
by themselves and make the next segment.  Earlier segments keep their hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.llm.tables import saved, table
from rdfloom.llm.words import mixed

#: Distinct texts that a part is meant for.
SLOTS = 8_192
#: Rows looked up at once in a part.  A text that many rows repeat is looked up by several tasks.
ROWS_AT_ONCE = 16_384
_DIGEST = 32
_SEGMENT = "part bigint, segment int, sizes array<int>, bits binary, digests binary, ids array<bigint>, counts array<bigint>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest_of(text: str) -> Column:
    """SHA-256 of a column's texts with A-Z lower-cased; a null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), 256))


def _bytes(digests: pa.Array) -> np.ndarray:
    """Digests as rows of bytes."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint8).reshape(-1, _DIGEST)


def _bit(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit of a level that each digest falls on.  Levels take turns with the four words of a digest, so different digests part some time."""
    word = np.ascontiguousarray(digests).view(np.uint64)[:, level % 4]
    return (mixed(word ^ mixed(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The size of each level and all levels' bits for distinct digests."""
    sizes, bits = [], [np.empty(0, bool)]
    while len(digests):
        size = 2 * len(digests)
        at = _bit(digests, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        digests = digests[~alone[at]]
    return sizes, np.concatenate(bits)


def slots(digests: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot that each digest falls on, -1 if none.  Only a digest that was hashed is sure to have its own."""
    rank = np.cumsum(bits) - 1
    found = np.full(len(digests), -1)
    left, start = np.arange(len(digests)), 0
    for level, size in enumerate(sizes):
        at = start + _bit(digests[left], level, size)
        found[left[bits[at]]] = rank[at[bits[at]]]
        left = left[~bits[at]]
        start += size
    return found


def _checked(digests: np.ndarray, segment: dict) -> np.ndarray:
    """The slot of each digest that a segment really holds, else -1."""
    total = sum(segment["sizes"])
    bits = np.unpackbits(np.frombuffer(segment["bits"], np.uint8), count=total).astype(bool)
    at = slots(digests, segment["sizes"], bits)
    held = np.frombuffer(segment["digests"], np.uint8).reshape(-1, _DIGEST)
    same = at >= 0
    same[same] = (held[at[same]] == digests[same]).all(axis=1)
    return np.where(same, at, -1)


def _extended(groups: pa.Table, segments: pa.Table) -> pa.Table:
    """A part's segments with ``groups`` added: known texts to their slots, new ones as one more segment."""
    digests = _bytes(groups["digest"].combine_chunks())
    ids, counts = groups["id"].combine_chunks(), groups["n"].to_numpy()
    new, out = np.ones(len(digests), bool), []
    for segment in sorted(segments.to_pylist(), key=lambda x: x["segment"]):
        at = _checked(digests, segment)
        found = np.flatnonzero(at >= 0)
        added, later = np.array(segment["counts"]), segment["ids"]
        added[at[found]] += counts[found]
        for slot, i in zip(at[found].tolist(), ids.take(pa.array(found)).to_pylist(), strict=True):
            later[slot] = max((x for x in (i, later[slot]) if x is not None), default=None)
        out.append(segment | {"ids": later, "counts": added.tolist()})
        new[found] = False
    if new.any():
        rest = np.flatnonzero(new)
        sizes, bits = perfect_hash(digests[rest])
        order = rest[np.argsort(slots(digests[rest], sizes, bits))]
        out.append({
            "part": groups["part"][0].as_py(), "segment": len(out), "sizes": sizes, "bits": np.packbits(bits).tobytes(),
            "digests": digests[order].tobytes(), "ids": ids.take(pa.array(order)).to_pylist(), "counts": counts[order].tolist()})
    kinds = [pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.Table.from_pylist(out, pa.schema(list(zip((c.split()[0] for c in _SEGMENT.split(", ")), kinds, strict=True))))


def _looked_up(rows: pa.Table, segments: pa.Table) -> pa.Table:
    """Each row with the id and the number of rows in its text's slot; nulls for an unknown text."""
    digests = _bytes(rows["digest"].combine_chunks())
    kept, size = pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.int64())
    for segment in segments.to_pylist():
        at = _checked(digests, segment)
        place = pa.array(at, mask=at < 0)
        kept = pc.coalesce(kept, pa.array(segment["ids"], pa.int64()).take(place))
        size = pc.coalesce(size, pa.array(segment["counts"], pa.int64()).take(place))
    return pa.table({"doc_id": rows["doc_id"], "digest": rows["digest"], "keep_id": kept, "group_size": size})


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(parts))


def extend(index: DataFrame | None, rows: DataFrame, parts: int) -> DataFrame:
    """An index with the texts of ``rows(doc_id, digest)`` added; None stands for an empty one.

    Of equal texts, the row with the largest ``doc_id`` stays; one without an id
    gives way to all others.  ``parts`` is fixed for an index: when there come to
    be far more than ``SLOTS`` texts for each, build it anew with more.
    """
    groups = rows.groupBy("digest").agg(F.max("doc_id").alias("id"), F.count("*").alias("n")).withColumn("part", _part(parts))
    index = rows.sparkSession.createDataFrame([], _SEGMENT) if index is None else index
    return saved(groups.groupBy("part").cogroup(index.groupBy("part")).applyInArrow(_extended, _SEGMENT), "copies-index")


def look_up(rows: DataFrame, index: DataFrame, parts: int) -> DataFrame:
    """``rows(doc_id, digest)`` with the ``keep_id`` and ``group_size`` that the index holds for their texts.

    Both are null for a text that it doesn't know.  Every row gives one row.
    Rows of one text are dealt out to as many tasks as their number asks for.
    """
    rows = saved(rows.select("doc_id", "digest"), "copies-rows").withColumn("part", _part(parts))
    chunks = rows.groupBy("part").agg(F.ceil(F.count("*") / ROWS_AT_ONCE).alias("chunks"))
    # The table is saved, so a task that runs again numbers its rows as before.
    dealt = rows.join(chunks, "part").withColumn("chunk", F.pmod(F.monotonically_increasing_id(), "chunks"))
    times = chunks.select("part", (F.col("chunks") - 1).alias("last"))
    copied = index.join(times, "part").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), "last"))).drop("last")
    both = dealt.groupBy("part", "chunk").cogroup(copied.groupBy("part", "chunk"))
    return both.applyInArrow(_looked_up, "doc_id bigint, digest binary, keep_id bigint, group_size bigint")


def parts_for(rows: int) -> int:
    """Parts of an index that may come to hold as many texts."""
    return max(1, -(-rows // SLOTS))


def drop_repeats(docs: DataFrame, index: DataFrame | None, parts: int) -> DataFrame:
    """The rows of ``docs`` whose texts are new to the index, one for each text: that with the largest ``doc_id``.

    Texts are equal if they differ in A-Z against a-z only; null and empty texts are
    equal.  Rows keep all their columns, whatever these are called.
    """
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)])
    keyed = docs.select(row.alias("row"), F.col("doc_id").alias("id"), digest_of("text").alias("digest"))
    order = F.struct(F.col("id").isNotNull(), "id")
    one = keyed.groupBy("digest").agg(F.max_by("row", order).alias("row"))
    if index is not None:
        known = look_up(keyed.select(F.lit(None).cast("bigint").alias("doc_id"), "digest").distinct(), index, parts)
        one = one.join(known.where("group_size is not null").select("digest"), "digest", "left_anti")
    return one.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def copied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays and the number of copies.

    The documents come in two deliveries, by id: the second is looked up in the
    index of the first.  Then every document is looked up in the index of both.
    """
    rows = saved(table(spark, data_dir, "documents").select("doc_id", digest_of("text").alias("digest")), "copies-digests")
    n, middle = rows.agg(F.count("*"), F.floor(F.min("doc_id") / 2 + F.max("doc_id") / 2)).first()
    parts, later = parts_for(n), F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    index = extend(extend(None, rows.where(~later), parts), rows.where(later), parts)
    found = look_up(rows, index, parts)
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
