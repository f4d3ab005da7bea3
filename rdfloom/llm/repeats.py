"""Removing long passages that a corpus repeats.

A word is removed if it lies in a window of 35 words that also starts anywhere
else.  Listing all windows of a corpus would cost many times its size.  Instead
its text becomes a de Bruijn graph over sampled places:

1. Every window has an anchor, its run of 11 words with the least hash.  Equal
   windows have equal anchors.  About one place in thirteen is an anchor.
2. Anchors are nodes; the words from one anchor to the next are an edge.  A
   count over the corpus tells which nodes repeat and which always have the
   same edge before or after them.
3. Joined back to their places, nodes linked by unbranched edges are compacted
   into paths.  All windows inside a path stand wherever the path does.
4. What is left are windows around the ends of paths.  Their words are looked up
   in the source text and compared by a 96-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rdfloom.llm.tables import saved, table, with_columns
from rdfloom.llm.words import EXACT, Words, least_place, marked, mixed, runs, slices, spans_of, stretches, whole, without, words

WINDOW, ANCHOR = 35, 11
_ANCHORS = "array<struct<place:int,next_place:int,node:bigint,before:bigint,after:bigint>>"
_WINDOWS = "array<struct<place:int,first:bigint,second:int>>"


def _anchors(w: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows that lie within one text, the anchor of each, and the hashes of all anchor-sized runs."""
    nodes = runs(w.hashes, anchor)
    inside = whole(w, window)
    return inside, least_place(nodes, window - anchor + 1)[inside] if len(inside) else inside, nodes


def _lists(first: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Array:
    """Rows dealt out to texts; ``first`` has each text's first row, and the number of rows last."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], list(columns)))


def _find_anchors(window: int, anchor: int):
    @F.arrow_udf(_ANCHORS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = [_lists(np.zeros(1), dict.fromkeys(("place", "next_place"), np.empty(0, np.int32)) | dict.fromkeys(("node", "before", "after"), np.empty(0, np.int64)))]
            for part in slices(texts):
                w = words(part, EXACT)
                at, nodes = _anchors(w, window, anchor)[1:]
                at = at[np.flatnonzero(np.diff(at, prepend=-1))]
                text = w.text_of_word()[at]
                linked = text[1:] == text[:-1]
                edge = np.zeros(len(at) + 1, np.uint64)
                edge[1:-1] = np.where(linked, stretches(w.hashes, at[:-1], at[1:] + anchor), np.uint64(0)) if len(at) else 0
                place = w.place()[at].astype(np.int32)
                following = np.full(len(at), -1, np.int32)
                following[:-1] = np.where(linked, place[1:], -1)
                out.append(_lists(np.searchsorted(at, w.first), {
                    "place": place, "next_place": following, "node": nodes[at].view(np.int64),
                    "before": edge[:-1].view(np.int64), "after": edge[1:].view(np.int64)}))
            yield pa.concat_arrays(out)

    return find.asNondeterministic()


def _open_windows(window: int, anchor: int):
    @F.arrow_udf(_WINDOWS)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        """Windows whose anchor repeats and that no path holds whole."""
        for texts, paths in batches:
            out, done = [_lists(np.zeros(1), {"place": np.empty(0, np.int32), "first": np.empty(0, np.int64), "second": np.empty(0, np.int32)})], 0
            for part in slices(texts):
                w = words(part, EXACT)
                inside, at, _ = _anchors(w, window, anchor)
                begin, end = _path_around(w, paths.slice(done, len(part)), at)
                left = (begin >= 0) & ((begin > inside) | (end < inside + window))
                place = inside[left]
                first, second = (runs(h, window)[place] if len(place) else np.empty(0, np.uint64) for h in (w.hashes, mixed(w.hashes + np.uint64(1))))
                out.append(_lists(np.searchsorted(place, w.first), {
                    "place": w.place()[place].astype(np.int32), "first": first.view(np.int64), "second": second.astype(np.uint32).view(np.int32)}))
                done += len(part)
            yield pa.concat_arrays(out)

    return find.asNondeterministic()


def _path_around(w: Words, paths: pa.Array, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the path that holds the anchor ``at``, or -1.  Paths are [begin, end, ...] lists in order."""
    n = np.asarray(pc.fill_null(pc.list_value_length(paths), 0), np.int64)
    bounds = np.asarray(paths.flatten(), np.int64) + np.repeat(w.first[:-1], n)
    begins, ends = np.append(bounds[::2], 1 << 62), np.append(bounds[1::2], 0)
    which = np.searchsorted(begins, at, "right") - 1
    held = (which >= 0) & (ends[which] > at)
    return np.where(held, begins[which], -1), np.where(held, ends[which], -1)


def _text_key() -> Column:
    """Equal texts share their key and so their repeats."""
    return F.unhex(F.md5(F.col("text")))


def _paths(anchors: DataFrame, anchor: int) -> DataFrame:
    """Compact repeated nodes into unbranched paths: their first word and the word after the last, for each text."""
    nodes = anchors.groupBy("node").agg(
        F.count("*").alias("n"), (F.min("before") == F.max("before")).alias("one_before"), (F.min("after") == F.max("after")).alias("one_after"))
    repeated = anchors.join(nodes.where("n > 1").drop("n"), "node").select("text_key", "place", "next_place", "one_before", "one_after").distinct()
    order = Window.partitionBy("text_key").orderBy("place")
    follows = F.coalesce((F.lag("next_place").over(order) == F.col("place")) & F.lag("one_after").over(order) & F.col("one_before"), F.lit(False))
    numbered = repeated.withColumn("starts", (~follows).cast("int")).withColumn("path", F.sum("starts").over(order))
    return numbered.groupBy("text_key", "path").agg(F.min("place").alias("begin"), (F.max("place") + anchor).alias("end"))


def find_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Spans of ``docs.text`` covered by windows of words that stand in two places or more.

    Returns ``text_key`` (the MD5 digest of a text) and ``spans`` (first word
    and word after the last, in turn; spans may overlap), for texts that have
    any.  Texts that are null or shorter than a window have none.
    """
    texts = docs.select("text").where("text is not null").withColumn("text_key", _text_key())
    anchors = texts.withColumn("found", _find_anchors(window, anchor)("text")).select("text_key", F.inline("found"))
    paths = saved(_paths(saved(anchors, "repeat-anchors"), anchor), "repeat-paths")
    listed = paths.groupBy("text_key").agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("begin", "end"))), lambda x: F.array(x["begin"], x["end"]))).alias("paths"))
    # Numbers of texts take less room than their digests.
    listed = saved(listed.withColumn("text_id", F.monotonically_increasing_id()), "repeat-texts")
    unsure = texts.join(listed, "text_key").withColumn("found", _open_windows(window, anchor)("text", "paths"))
    unsure = saved(unsure.select("text_id", F.inline("found")), "repeat-windows")
    again = unsure.groupBy("first", "second").count().where("count > 1").drop("count")
    # Windows next to each other become one span.
    places = unsure.join(again, ["first", "second"]).select("text_id", "place").distinct()
    run = F.col("place") - F.row_number().over(Window.partitionBy("text_id").orderBy("place"))
    found = places.withColumn("run", run).groupBy("text_id", "run").agg(F.min("place").alias("begin"), (F.max("place") + window).alias("end"))
    spans = found.groupBy("text_id").agg(F.flatten(F.collect_list(F.array("begin", "end"))).alias("windows"))
    none = F.array().cast("array<int>")
    ends = F.filter(F.transform("paths", lambda x, i: F.struct(x.alias("begin"), F.get("paths", i + 1).alias("end"), (i % 2 == 0).alias("first"))),
                    lambda x: x["first"] & (x["end"] - x["begin"] >= window))
    long = F.flatten(F.transform(ends, lambda x: F.array(x["begin"], x["end"])))
    both = listed.join(spans, "text_id", "left").select("text_key", F.concat(long, F.coalesce("windows", none)).alias("spans"))
    return saved(both.where(F.size("spans") > 0), "repeats")


def _removed():
    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,text:string>")
    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        names = ["n_words", "n_removed", "text"]
        for texts, spans in batches:
            out, done = [pa.StructArray.from_arrays([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.string())], names)], 0
            for part in slices(texts):
                w = words(part, EXACT)
                covered = marked(spans.slice(done, len(part)), w)
                total = np.concatenate([[0], np.cumsum(covered)])
                kept = without(part, spans_of(covered, w), EXACT) if covered.any() else part.cast(pa.string())
                out.append(pa.StructArray.from_arrays([pa.array(np.diff(w.first)), pa.array(np.diff(total[w.first])), kept], names))
                done += len(part)
            yield pa.concat_arrays(out)

    return remove.asNondeterministic()


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word of ``docs.text`` that lies in a repeated window; all copies of a passage go.

    Adds ``n_words`` (of the text given) and ``n_removed``.  A null text stays
    null, with no words.  Every row gives one row, repeated ones too; other
    columns stay, but for those of these names.
    """
    found = find_repeats(docs, window).withColumnRenamed("text_key", "_key")
    joined = docs.withColumn("_key2", _text_key()).join(found.select("_key", F.col("spans").alias("_spans")), F.col("_key2") == F.col("_key"), "left")
    cut = joined.withColumn("_cut", _removed()("text", "_spans"))
    rows = with_columns(cut, {"n_words": F.col("_cut.n_words"), "n_removed": F.col("_cut.n_removed")})
    kept = [F.col("_cut.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in rows.columns if c not in ("_key", "_key2", "_spans", "_cut")]
    return rows.select(*kept)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that stand elsewhere too."""
    found = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D\x20]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
