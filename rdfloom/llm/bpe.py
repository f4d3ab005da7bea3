"""Encoding and decoding texts with a byte-pair vocabulary, long texts in parallel.

A long text is halved until every piece is short.  The pieces are encoded by
different tasks and joined two by two, like the branches of a tree.  A cut may
split a word, so each join encodes a window around the cut anew and widens it
until it meets tokens that both sides have at the same places.  A token
sequence in which every neighbouring pair is one that the vocabulary produces
is the encoding of its text, so the result equals that of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from rdfloom.llm.tables import table
from rdfloom.llm.words import slices

PIECE = 16_384
_FIRST_WINDOW = 64
_WORDS_KEPT = 200_000
_WORDS_AT_ONCE = 10_000


class Encoder:
    """One task's tokenizer.  Where it drops white space, each distinct word is encoded once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[bytes, bytes] = {}
        self.by_word = self.ids("a b,\nc") == [i for x in ("a", "b,", "c") for i in self.ids(x)]

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if not self.by_word:
            return [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        split = [t.encode().split() for t in texts]
        found = list(map(self.words.get, chain.from_iterable(split)))
        if None in found:
            if len(self.words) > _WORDS_KEPT:
                self.words = {}
            new = list({w for w, ids in zip(chain.from_iterable(split), found, strict=True) if ids is None})
            for i in range(0, len(new), _WORDS_AT_ONCE):
                some = new[i:i + _WORDS_AT_ONCE]
                ids = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
                self.words.update((w, np.array(x.ids, np.int32).tobytes()) for w, x in zip(some, ids, strict=True))
            found = [self.words[w] if ids is None else ids for w, ids in zip(chain.from_iterable(split), found, strict=True)]
        each = iter(found)
        return [np.frombuffer(b"".join(islice(each, len(ws))), np.int32) for ws in split]

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def places(self, text: str, at: int = 0) -> list[tuple[int, int, int]]:
        """Token ids of a text with their first and last places, counted from ``at``."""
        x = self.tokenizer.encode(text, add_special_tokens=False)
        return [(i, b + at, e + at) for i, (b, e) in zip(x.ids, x.offsets, strict=True)]

    def join(self, left: np.ndarray, right: np.ndarray, text: str, cut: int) -> np.ndarray:
        """The token ids of ``text`` from those of its parts before and after ``cut``."""
        width = _FIRST_WINDOW
        while True:
            begin, end = max(0, cut - width), min(len(text), cut + width)
            middle = self.places(text[begin:end], begin)
            first = (0, 0) if begin == 0 else self._meet(left[::-1], self.places(text[begin:cut], begin)[::-1], middle)
            last = (len(middle) - 1, 0) if end == len(text) else self._meet(right, self.places(text[cut:end], cut), middle)
            if first and last and first[0] <= last[0] + (begin == 0 or end == len(text)):
                ids = np.array([x[0] for x in middle[first[0]:last[0] + 1]], np.int32)
                before = left[:0] if begin == 0 else left[:len(left) - first[1]]
                after = right[:0] if end == len(text) else right[last[1]:]
                return np.concatenate([before, ids, after])
            width *= 2

    @staticmethod
    def _meet(side: np.ndarray, near: list, middle: list) -> tuple[int, int] | None:
        """The token farthest from the cut that a side, its own window and the joint window share.

        Gives its place in ``middle`` and how many tokens the side has up to it.
        """
        where = {x: i for i, x in enumerate(middle)}
        best = None
        for n, x in enumerate(near[:-1], 1):
            if n > len(side) or side[n - 1] != x[0]:
                break
            if x in where:
                best = (where[x], n)
        return best


def _encoder(definition, kept: dict = {}) -> Encoder:
    """The process's encoder of a broadcast definition; it outlives single tasks."""
    key = hash(definition.value)
    if key not in kept:
        kept.clear()
        kept[key] = Encoder(definition.value)
    return kept[key]


_RESULT = StructType([StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())])


def _result(encoder: Encoder, ids: list[np.ndarray], decoded: bool) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)])
    tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids]), pa.int32()))
    texts = pa.array([encoder.decode(x) if decoded else None for x in ids], pa.string())
    return pa.StructArray.from_arrays([tokens, texts], ["token_ids", "decoded"])


def _encode(definition, decoded: bool):
    @F.arrow_udf(_RESULT)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(definition)
        for texts in batches:
            parts = [_result(encoder, encoder.encode(x.fill_null("").to_pylist()), decoded) for x in slices(texts)]
            yield pa.concat_arrays(parts) if parts else _result(encoder, [], decoded)

    return encode.asNondeterministic()  # so that it runs once for all uses of its result


def _join(definition, decoded: bool):
    @F.arrow_udf(_RESULT)
    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(definition)
        for groups in batches:
            out = []
            for group in groups:
                parts = [(x["piece"].as_py(), np.asarray(x["ids"].values, np.int32)) for x in group]
                while len(parts) > 1:
                    parts = [(a[0] + b[0], encoder.join(a[1], b[1], a[0] + b[0], len(a[0])))
                             for a, b in zip(parts[::2], parts[1::2], strict=True)]
                out.append(parts[0][1])
            yield _result(encoder, out, decoded)

    return join.asNondeterministic()


def vocabulary(spark: SparkSession, path: str | None = None):
    """A tokenizer's JSON file, sent to all executors; by default word_bpe_49k.json in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, definition, decoded: bool = False, piece: int = PIECE) -> DataFrame:
    """Add ``token_ids``, the tokens of each whole ``text``, without special tokens added.

    With ``decoded``, add the text that the tokens give back, too; special
    tokens are part of it.  A null or empty text has no tokens.  Every row
    gives one row, repeated ones too; columns of these names are replaced.
    Texts of up to ``piece`` characters are encoded where they are; only longer
    ones are dealt out.
    """
    added = ["token_ids", "decoded"][:1 + decoded]
    columns = [c for c in docs.columns if c.lower() not in added]
    size = F.coalesce(F.length("text"), F.lit(0))
    short = docs.where(size <= piece).select(*[f"`{c}`" for c in columns], _encode(definition, decoded)("text").alias("_new"))
    # The number of pieces is the power of two that makes them short enough.
    pieces = F.pow(F.lit(2), F.ceil(F.log2(size / piece))).cast("int")
    rest = F.struct(F.lit(True).alias("_"), *[f"`{c}`" for c in columns if c != "text"])
    long = docs.where(size > piece).select(F.monotonically_increasing_id().alias("id"), rest.alias("row"), "text", pieces.alias("n"))
    begin = F.floor(F.length("text") * F.col("k") / F.col("n")).cast("int")
    end = F.floor(F.length("text") * (F.col("k") + 1) / F.col("n")).cast("int")
    dealt = (long.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
             .select("id", "k", F.when(F.col("k") == 0, F.col("row")).alias("row"), F.col("text").substr(begin + 1, end - begin).alias("piece"))
             .repartition("id", "k").withColumn("ids", _encode(definition, False)("piece")["token_ids"]))
    joined = dealt.groupBy("id").agg(
        F.max_by("row", -F.col("k")).alias("row"), F.sort_array(F.collect_list(F.struct("k", "piece", "ids"))).alias("parts"))
    whole = [F.concat_ws("", "parts.piece").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in columns]
    found = short.unionByName(joined.select(*whole, _join(definition, decoded)("parts").alias("_new")))
    return found.select(*[f"`{c}`" for c in columns], *[F.col(f"_new.{c}") for c in added])


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both."""
    found = encode(table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary(spark), decoded=True)
    return found.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
