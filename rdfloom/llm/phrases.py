"""Phrases that stand together more often than their parts suggest.

Frequent phrases are counted by dynamic itemset counting.  The corpus is dealt into
shards, which are scanned in turn, over and over.  Words are counted from the start.
A longer phrase becomes active as soon as the phrases without its last and without
its first word have both been seen often enough, while these are still being counted.
It is counted in every shard once and is then complete.  The scans end when nothing
is active any more.

What has been seen often enough is kept in a bit table of fixed size, which every
task gets.  A phrase is active while the table of now holds both parts and that of
one cycle ago doesn't.  Bits are only ever added, so that holds for exactly one cycle,
also for a phrase that another one's bits let in: a crowded table costs time, not
exactness.  Phrases are told apart by a hash of 64 bits until they are named at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rdfloom.llm.tables import saved, table
from rdfloom.llm.words import SPACED, Alphabet, mixed, slices, words

SHARDS = 4
#: Words of the longest phrases.
LONGEST = 5
#: Occurrences of a frequent phrase.
LEAST = 100
#: Phrases that are reported for each language.
BEST = 2_000
#: Size of the table of what has been seen often enough: one bit for each of some 100 million places.
TABLE_BYTES = 1 << 24
_TEXT_BYTES = 1 << 22
_END = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
#: Words between blanks, tabs and punctuation that ends a piece; A-Z count as a-z.
PIECES = Alphabet(~_END & ~np.isin(np.arange(256), list(b" \t")), SPACED.folded)


class Runs(NamedTuple):
    """All phrases of several texts.

    ``keys[k]`` are those of k words by first word, of which ``whole[k]`` lie within
    a piece; ``text`` gives the row that a word stands in.
    """

    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    keys: list[np.ndarray]
    whole: list[np.ndarray]


def _language(name: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little"))


def _runs(batch: pa.RecordBatch, longest: int) -> Iterator[Runs]:
    """The phrases of a batch of ``(lang, text)``; those of no words stand for each text's words."""
    done = 0
    for texts in slices(batch["text"], _TEXT_BYTES):
        w = words(texts, PIECES)
        language = np.array([_language(x) for x in batch["lang"].slice(done, len(texts)).to_pylist()], np.uint64)
        text = w.text_of_word()
        piece = np.searchsorted(np.flatnonzero(_END[w.data]), w.start) + text
        empty = mixed(language[text])
        first = mixed(w.hashes ^ empty)
        keys, whole = [empty, first], [np.ones(len(text), bool)] * 2
        for k in range(2, longest + 1):
            n = max(0, len(text) - k + 1)
            keys.append(mixed(keys[-1][:n] * np.uint64(0x9E3779B97F4A7C15) + first[k - 1:]))
            whole.append(piece[:n] == piece[k - 1:])
        yield Runs(w.data, w.start, w.end, text + done, keys, whole)
        done += len(texts)


def _sent(spark: SparkSession, *tables: np.ndarray | None):
    """Bit tables for all tasks, compressed: most of their bits are unset."""
    return spark.sparkContext.broadcast([None if x is None else (len(x), pa.compress(x, "zstd", asbytes=True)) for x in tables])


def _received(sent) -> list[np.ndarray | None]:
    return [None if x is None else np.frombuffer(pa.decompress(x[1], x[0], "zstd"), np.uint8) for x in sent.value]


def _held(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a bit table holds each key."""
    at = keys & np.uint64(8 * len(places) - 1)
    return (places[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _active(runs: Runs, now: np.ndarray, past: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and first words of the active phrases; without an earlier table, words are active as well."""
    if past is None:
        yield from ((keys, np.arange(len(keys))) for keys in runs.keys[:2])
    for k in range(2, len(runs.keys)):
        parts, at = runs.keys[k - 1], np.flatnonzero(runs.whole[k])
        at = at[_held(now, parts[at])]
        at = at[_held(now, parts[at + 1])]
        if past is not None and len(at):
            at = at[~(_held(past, parts[at]) & _held(past, parts[at + 1]))]
        yield runs.keys[k][at], at


def _scan(tables, longest: int):
    """Counts the active phrases of texts and names a text that holds each."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, past = _received(tables)
        for batch in batches:
            for runs in _runs(batch, longest):
                keys, at = map(np.concatenate, zip(*_active(runs, now, past), strict=True))
                keys, first, n = np.unique(keys, return_index=True, return_counts=True)
                docs = batch["doc"].take(pa.array(runs.text[at[first]]))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n, pa.int64()), docs], ["key", "n", "doc"])

    return scan


def _name(longest: int):
    """Spells out the phrases whose keys stand beside a text that holds them."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = np.sort(np.asarray(batch["keys"].flatten(), np.int64).view(np.uint64))
            for runs in _runs(batch, longest):
                raw = PIECES.folded.astype(np.uint8)[runs.raw].tobytes()
                for k in range(longest + 1):
                    at = np.flatnonzero(runs.whole[k])
                    place = np.minimum(np.searchsorted(wanted, runs.keys[k][at]), len(wanted) - 1)
                    at = at[wanted[place] == runs.keys[k][at]]
                    found, first = np.unique(runs.keys[k][at], return_index=True)
                    first = at[first]
                    places = zip(runs.start[first].tolist(), runs.end[first + max(k, 1) - 1].tolist(), strict=True)
                    phrases = [b" ".join(raw[b:e].split()).decode() if k else "" for b, e in places]
                    lang = batch["lang"].take(pa.array(runs.text[first]))
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), lang, pa.array(phrases, pa.string())], ["key", "lang", "phrase"])

    return name


def _total(counts: list[DataFrame], least: int) -> DataFrame:
    """Keys counted often enough in several scans together."""
    return reduce(DataFrame.unionByName, counts).groupBy("key").agg(F.sum("n").alias("n"), F.min("doc").alias("doc")).where(F.col("n") >= least)


def _bits(keys: DataFrame, size: int) -> np.ndarray:
    """The bit table of ``size`` bytes that holds some keys.  No more than the table itself comes to the driver."""
    place = F.col("key").bitwiseAND(F.lit(8 * size - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(F.lit(63)).cast("int"))
    found = keys.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(size // 8, np.uint64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out.view(np.uint8)


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, shards: int = SHARDS, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in ``docs(lang, text)``.

    Returns ``lang, phrase, n``, counted by language, with the phrase's words joined
    by one blank.  The empty phrase gives all words of a language.  Phrases don't
    reach over punctuation or line ends; A-Z count as a-z.  A null language counts as
    ``und``; null and empty texts have no words.  Repeated rows count each time.
    ``table_bytes`` is a power of two.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text != ''")
    texts = texts.withColumn("doc", F.monotonically_increasing_id())
    texts = saved(texts.withColumn("shard", F.pmod("doc", F.lit(shards)).cast("int")), "phrases-texts", "shard")
    counts, tables = [], [np.zeros(table_bytes, np.uint8)]
    for step in count():
        now, past = tables[-1], tables[-1 - shards] if step >= shards else None
        if past is not None and (now == past).all():
            break
        shared = _sent(spark, now, past)
        found = texts.where(F.col("shard") == step % shards).select("lang", "text", "doc").mapInArrow(_scan(shared, longest), "key bigint, n bigint, doc bigint")
        counts.append(saved(found.groupBy("key").agg(F.sum("n").alias("n"), F.min("doc").alias("doc")), "phrases-counts"))
        shared.destroy()
        tables = [*tables[-shards:], now | _bits(_total(counts[-shards:], least), table_bytes)]
    total = saved(_total(counts, least), "phrases-frequent")
    wanted = total.groupBy("doc").agg(F.collect_list("key").alias("keys"))
    named = texts.join(wanted, "doc").select("lang", "text", "keys").mapInArrow(_name(longest), "key bigint, lang string, phrase string")
    named = named.groupBy("key").agg(F.first("lang").alias("lang"), F.first("phrase").alias("phrase"))
    return saved(total.join(named, "key").select("lang", "phrase", "n"), "phrases")


def collocations(found: DataFrame, best: int = BEST) -> DataFrame:
    """Each language's ``best`` phrases by how much more often they occur than their parts would by chance.

    ``found(lang, phrase, n)`` holds all frequent phrases.  A phrase of ``a``
    occurrences is cut in two where its parts, with ``l`` and ``r`` occurrences,
    explain most of them: where 1000 * a * n / (l * r) is lowest, ``n`` being the
    language's words.  A phrase that only occurs within one longer phrase is left out.
    """
    words_, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    longer = found.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("n").alias("a"), words_.alias("words"), size.alias("size"))
    # If a longer phrase holds all occurrences of a phrase, so does one with a single word more.
    inner = longer.where("size > 2").select("lang", "a", F.explode(F.array(
        F.array_join(F.expr("slice(words, 1, size - 1)"), " "), F.array_join(F.expr("slice(words, 2, size - 1)"), " "))).alias("phrase")).distinct()
    cuts = longer.join(inner, ["lang", "phrase", "a"], "left_anti").withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.withColumn("left", F.array_join(F.expr("slice(words, 1, k)"), " ")).withColumn("right", F.array_join(F.expr("slice(words, k + 1, size - k)"), " "))
    cuts = cuts.join(found.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(found.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.join(found.where("phrase = ''").select("lang", "n"), "lang")
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    cuts = cuts.withColumn("above", wide["a"] * F.lit(1000).cast("decimal(4,0)") * wide["n"]).withColumn("below", wide["l"] * wide["r"])
    cuts = cuts.withColumn("score", F.expr("above div below"))
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of the documents that hang together most, for each language."""
    return collocations(frequent_phrases(table(spark, data_dir, "documents").select("lang", "text")))
