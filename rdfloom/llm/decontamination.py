"""Removing benchmark passages from training text.

The windows of ten consecutive words of every benchmark item go into a
broadcast hash set.  Each task slides a window over its own documents' words
and looks them up; a hit is then compared word by word.  The documents are
never shuffled.

A benchmark is bounded by ``part_bytes``: a larger one is cut into parts, and
the documents are scanned once for each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rdfloom.llm.tables import saved, table, with_columns
from rdfloom.llm.words import ALNUM, marked, runs, slices, spans_of, whole, without, words

WINDOW = 10
PART_BYTES = 16_000_000
_HITS = "struct<n_words:bigint,n_hit:bigint,hit_spans:array<int>,items:array<string>>"


class WindowIndex:
    """Windows of benchmark items: their hashes, words and items."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        w = words(pa.array([text for _, text in items], pa.string()), ALNUM)
        self.by_length: dict[int, dict[int, tuple[bytes, set[str]]]] = {}
        for i, (item, _) in enumerate(items):
            first, last = w.first[i], w.first[i + 1]
            size = min(window, last - first)
            if not size:
                continue
            found = self.by_length.setdefault(int(size), {})
            for at, key in enumerate(runs(w.hashes[first:last], int(size)).tolist(), first):
                names = found.setdefault(key, (self.normal(w, at, size), set()))[1]
                if item is not None:
                    names.add(item)
        self.sorted = {n: np.sort(np.fromiter(x, np.uint64, len(x))) for n, x in self.by_length.items()}

    @staticmethod
    def normal(w, at: int, size: int) -> bytes:
        """The words from ``at`` on, lower case, joined by one space."""
        return b" ".join(ALNUM.folded[w.data[s:e]].astype(np.uint8).tobytes()
                         for s, e in zip(w.start[at:at + size], w.end[at:at + size], strict=True))

    def hits(self, w) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and items of every window that stands in the texts of ``w``."""
        for size, keys in self.sorted.items():
            at = whole(w, size)
            found = runs(w.hashes, size)[at] if len(at) else np.empty(0, np.uint64)
            bits = np.uint64(64 - max(16, int(len(keys) * 16).bit_length()))
            maybe = np.zeros(1 << (64 - int(bits)), bool)
            maybe[keys >> bits] = True
            near = np.flatnonzero(maybe[found >> bits])
            near = near[keys[np.minimum(np.searchsorted(keys, found[near]), len(keys) - 1)] == found[near]]
            for place, key in zip(at[near].tolist(), found[near].tolist(), strict=True):
                same, items = self.by_length[size][key]
                if self.normal(w, place, size) == same:
                    yield place, size, items


def _scan(index) -> object:
    """A column function: the hits in each text, added to those of earlier parts."""

    @F.arrow_udf(_HITS)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans, items in batches:
            out, done = [], 0
            for part in slices(texts):
                w = words(part, ALNUM)
                covered = marked(spans.slice(done, len(part)), w)
                names = [set(x or ()) for x in items.slice(done, len(part)).to_pylist()]
                text = w.text_of_word()
                for place, size, found in index.value.hits(w):
                    covered[place:place + size] = True
                    names[text[place]] |= found
                total = np.concatenate([[0], np.cumsum(covered)])
                out.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(w.first), pa.int64()), pa.array(total[w.first[1:]] - total[w.first[:-1]], pa.int64()),
                     spans_of(covered, w), pa.array([sorted(x) for x in names], pa.list_(pa.string()))],
                    ["n_words", "n_hit", "hit_spans", "items"]))
                done += len(part)
            yield pa.concat_arrays(out) if out else pa.array([], pa.struct(
                [("n_words", pa.int64()), ("n_hit", pa.int64()), ("hit_spans", pa.list_(pa.int32())),
                 ("items", pa.list_(pa.string()))]))

    return scan.asNondeterministic()  # else filters on its result would run it again


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """Mark the words of ``docs.text`` that lie in a window of a ``benchmark`` item.

    An item with fewer than ``window`` words is one window; one without words
    or text has none.  Adds ``n_words``, ``n_hit`` (words inside hits),
    ``hit_spans`` (first word and word after the last, in turn) and ``items``
    (sorted ids, as strings, of the items found; an item without an id marks
    words but isn't listed).  A null text has no words.  Every row of ``docs``
    gives one row, repeated ones too; columns of these names are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + 2 * size // part_bytes
    found = with_columns(docs, {"hit_spans": F.array().cast("array<int>"), "items": F.array().cast("array<string>")})
    for k in range(parts):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).collect()
        index = spark.sparkContext.broadcast(WindowIndex([tuple(x) for x in part], window))
        hits = found.withColumn("_hits", _scan(index)("text", "hit_spans", "items"))
        found = with_columns(hits.drop("hit_spans", "items"), {c: F.col(f"_hits.{c}") for c in ("n_words", "n_hit", "hit_spans", "items")}).drop("_hits")
        if k + 1 < parts:
            found = saved(found, "benchmark-hits")
    return found


@F.arrow_udf(StringType())
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return without(texts, spans, ALNUM)


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, most: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages; rows keep their columns.

    Hit spans are cut from the text.  A document of which more than the share
    ``most`` is hit goes as a whole.  All others stay as they are.
    """
    found = find_benchmark(docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), "text"), benchmark)
    kept = found.where(F.col("n_hit") <= most * F.col("n_words"))
    text = F.when(F.col("n_hit") > 0, _cut("text", "hit_spans")).otherwise(F.col("text"))
    return kept.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark hits of every document: counts, and a digest of the items found."""
    found = find_benchmark(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
