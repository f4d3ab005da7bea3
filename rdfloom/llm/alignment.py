"""Alignment of two tokenizers over the same texts.

Each text is encoded by both.  Where a token of one ends at the same byte as a token
of the other, the text can be cut; between two such cuts lies a group of tokens that
correspond as a whole.  The cuts are found by divide and conquer: search for the end
nearest to the middle of an interval that both share, by bisection, and go on with
both halves.  An interval without a shared end is a group.

Tokens whose bytes overlap are linked.  How often two ids are linked in the whole
corpus tells how well they translate each other.  For these counts, texts are taken
in blocks: each block asks once for the pairs of its own.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import secrets
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rdfloom.llm.tables import saved, table
from rdfloom.llm.words import slices

#: How the byte-level tokenizer splits a text before it joins bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that is too long for the faster library.
_GAP = re.compile(r"\s{999}")
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")
#: Letters of a text that are encoded at once, up to the next place where both tokenizers allow a cut.
PIECE = 1 << 16
_TEXT_BYTES = 1 << 20
_BLOCK_BYTES = 1 << 21
_LISTS = ("a_ids", "b_ids", "a_sizes", "b_sizes")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it can be printed, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoders:
    """Both tokenizers of a process.

    A long text is cut before single blanks between two other characters: neither
    tokenizer has a token across such a place.
    """

    def __init__(self, a: str, b: bytes):
        self.definition = a
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b)
        letters = _byte_letters()
        model = json.loads(a)["model"]
        self.a_bytes = [b""] * (max(model["vocab"].values()) + 1)
        for token, i in model["vocab"].items():
            self.a_bytes[i] = bytes(letters[c] for c in token)
        merged = [model["vocab"]["".join(x if isinstance(x, list) else x.split(" "))] for x in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("this vocabulary doesn't number its tokens in the order of merges")
        ranks = {self.a_bytes[i]: i for i in [*range(merged[0]), *merged]}
        self.a = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("this vocabulary has pieces that reach over blanks")
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_length, self.b_length = (np.array(list(map(len, x)), np.int32) for x in (self.a_bytes, self.b_bytes))
        self.ids = max(len(self.a_bytes), len(self.b_bytes))
        #: Every id in decimal with each mark that can follow it.
        self.marked = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(self.ids)]

    @cached_property
    def slow_a(self) -> Tokenizer:
        """The byte-level tokenizer in the library that takes every text."""
        found = Tokenizer.from_str(self.definition)
        found.encode_special_tokens = True
        found.no_truncation()
        found.no_padding()
        return found

    def _a_ids(self, text: str) -> list[int]:
        return self.slow_a.encode(text, add_special_tokens=False).ids if _GAP.search(text) else self.a.encode_ordinary(text)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both encodings of each text; empty ones where either can't give the text back."""
        pieces = [list(_pieces(t)) for t in texts]
        flat = list(chain.from_iterable(pieces))
        both = zip((self._a_ids(" " + p) for p in flat), self.b.encode(flat, num_threads=1), strict=True)
        out = []
        for parts in pieces:
            found = [(p, x, y) for p, (x, y) in zip(parts, islice(both, len(parts)), strict=True)]
            right = all(self._spelled(self.a_bytes, x) == b" " + p.encode() == self._spelled(self.b_bytes, y) for p, x, y in found)
            out.append(tuple(np.fromiter(chain.from_iterable(x[i] for x in found if right), np.int32) for i in (1, 2)))
        return out

    @staticmethod
    def _spelled(tokens: list[bytes], ids: list[int]) -> bytes:
        return b"".join(map(tokens.__getitem__, ids))


def _pieces(text: str) -> Iterator[str]:
    """A text without the blanks that it is cut at."""
    at = 0
    while len(text) - at > PIECE and (cut := _CUT.search(text, at + PIECE)):
        yield text[at:cut.start()]
        at = cut.end()
    if text:
        yield text[at:]


def _encoders(files, kept: dict = {}) -> Encoders:
    """The process's tokenizers of broadcast definitions; they outlive single tasks."""
    key = hash(files.value)
    if key not in kept:
        kept.clear()
        kept[key] = Encoders(*files.value)
    return kept[key]


def shared_cuts(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the values that ``b`` holds, too, within the intervals from ``low`` up to ``high``.

    All intervals are worked on at once.  Each looks up the value in its middle, then
    those beside it, farther and farther away, until ``b`` has one.
    """
    found, tried = [], np.zeros(len(low), np.int64)
    while True:
        open_ = tried < high - low
        low, high, tried = low[open_], high[open_], tried[open_]
        if not len(low):
            return np.sort(np.concatenate([np.empty(0, np.int64), *found]))
        at = (low + high) // 2 + np.where(tried % 2, -1, 1) * ((tried + 1) // 2)
        inside = (at >= low) & (at < high)
        value = a[np.where(inside, at, 0)]
        hit = inside & (b[np.minimum(np.searchsorted(b, value), len(b) - 1)] == value)
        found.append(at[hit])
        low, high, tried = (
            np.concatenate([low[~hit], low[hit], at[hit] + 1]), np.concatenate([high[~hit], at[hit], high[hit]]),
            np.concatenate([tried[~hit] + 1, np.zeros(2 * hit.sum(), np.int64)]))


def _links(a: np.ndarray, b: np.ndarray, a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens whose bytes overlap, in order: the first of each, and both ids as one number.

    Every stretch between two neighbouring ends, whosever they are, lies in one token
    of each, and two tokens have only one such stretch in common.
    """
    if not len(a):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a_ends, b_ends = (np.zeros(a_end[-1] + 1, bool) for _ in range(2))
    a_ends[a_end], b_ends[b_end] = True, True
    ends = np.flatnonzero(a_ends | b_ends)
    i, j = (np.cumsum(x, dtype=np.int32)[ends] - x[ends] for x in (a_ends, b_ends))
    return i, (a[i].astype(np.int64) << 32) | b[j]


def _list(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values, kind))


class Aligned(NamedTuple):
    """Several texts, one after another: tokens, groups and links, and how many of them there are up to the end of each text."""

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    links: np.ndarray
    a_upto: np.ndarray
    b_upto: np.ndarray
    groups_upto: np.ndarray
    links_upto: np.ndarray


def aligned(encoders: Encoders, texts: pa.Array) -> Aligned:
    """Encode texts with both tokenizers and align them; a null is an empty text."""
    found = [x for part in slices(texts, _TEXT_BYTES) for x in encoders.encode(part.fill_null("").to_pylist())]
    a, b = (np.concatenate([np.empty(0, np.int32), *[x[i] for x in found]]) for i in (0, 1))
    a_upto, b_upto = (np.cumsum([len(x[i]) for x in found], dtype=np.int64) for i in (0, 1))
    a_end, b_end = np.cumsum(encoders.a_length[a], dtype=np.int32), np.cumsum(encoders.b_length[b], dtype=np.int32)
    last = a_upto[np.diff(a_upto, prepend=0) > 0] - 1
    cuts = np.sort(np.concatenate([last, shared_cuts(a_end, b_end, np.concatenate([[0], last[:-1] + 1])[:len(last)], last)]))
    first, links = _links(a, b, a_end, b_end)
    return Aligned(
        a, b, np.diff(cuts, prepend=-1), np.diff(np.searchsorted(b_end, a_end[cuts]), prepend=-1), links,
        a_upto, b_upto, np.searchsorted(cuts, a_upto), np.searchsorted(first, a_upto))


def _align(files):
    @F.arrow_udf("struct<" + ", ".join(f"{c}: array<int>" for c in _LISTS) + ">")
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = _encoders(files)
        for texts in batches:
            x = aligned(encoders, texts)
            ends = (x.a_upto, x.b_upto, x.groups_upto, x.groups_upto)
            yield pa.StructArray.from_arrays([_list(v, e, pa.int32()) for v, e in zip(x[:4], ends, strict=True)], list(_LISTS))

    return align.asNondeterministic()


def _digests(x: Aligned, encoders: Encoders) -> list[str]:
    """SHA-256 of each text's groups: ids with a comma between tokens, a bar between tokenizers and a semicolon between groups."""
    a_end, b_end = np.cumsum(x.a_sizes), np.cumsum(x.b_sizes)
    a, b = x.a.astype(np.int64), x.b.astype(np.int64)
    a[a_end - 1] += encoders.ids
    b[b_end - 1] += 2 * encoders.ids
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.repeat(b_end - x.b_sizes, x.a_sizes)] = a
    codes[np.arange(len(b)) + np.repeat(a_end, x.b_sizes)] = b
    ends = (x.a_upto + x.b_upto).tolist()
    texts = (b"".join(map(encoders.marked.__getitem__, codes[i:j].tolist())) for i, j in zip([0, *ends], ends, strict=False))
    return [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in texts]


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_DESCRIBED = ", ".join(f"{c}: bigint" for c in _COUNTS) + ", groups_sha256: string, links: binary, block: bigint, pairs: array<struct<pair: bigint, n: bigint>>"


def _described(encoders: Encoders, texts: pa.Array) -> pa.Array:
    """Counts and digests of a block of texts.

    The block's different pairs stand in its first row.  ``links`` has the place of
    each link among them, in as few bytes as do.
    """
    x = aligned(encoders, texts)
    pairs, place, n = np.unique(x.links, return_inverse=True, return_counts=True)
    width = max(1, (len(pairs).bit_length() + 7) // 8)
    packed = place.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].tobytes()
    ends = (x.links_upto * width).tolist()
    links = [packed[i:j] for i, j in zip([0, *ends], ends, strict=False)]
    counts = [pa.array(np.diff(upto, prepend=0), pa.int64()) for upto in (x.a_upto, x.b_upto, x.groups_upto, x.links_upto)]
    of_block = pa.ListArray.from_arrays(
        pa.array([0, *[len(pairs)] * len(texts)], pa.int32()), pa.StructArray.from_arrays([pa.array(pairs), pa.array(n, pa.int64())], ["pair", "n"]))
    block = pa.array(np.full(len(texts), secrets.randbits(63)), pa.int64())
    return pa.StructArray.from_arrays(
        [*counts, pa.array(_digests(x, encoders), pa.string()), pa.array(links, pa.binary()), block, of_block], [*_COUNTS, "groups_sha256", "links", "block", "pairs"])


def _describe(files):
    @F.arrow_udf(f"struct<{_DESCRIBED}>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = _encoders(files)
        for texts in batches:
            parts = [_described(encoders, x) for x in slices(texts, _BLOCK_BYTES)]
            yield pa.concat_arrays(parts) if parts else _described(encoders, texts)

    return describe.asNondeterministic()


def tokenizers(spark: SparkSession, a: str | None = None, b: str | None = None):
    """Two tokenizers' files, sent to all executors: a byte-level one and one of pieces with byte fallback.

    By default byte_bpe_50k.json and piece_bpe_32k.model in ``TOKENIZER_DIR``.
    """
    with open(a or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        first = f.read()
    with open(b or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return spark.sparkContext.broadcast((first, f.read()))


def align(docs: DataFrame, files) -> DataFrame:
    """Add both encodings of ``text`` and their groups.

    ``a_ids`` and ``b_ids`` are the tokens; the k-th group has the next ``a_sizes[k]``
    and ``b_sizes[k]`` of them.  Both encode the text with a blank before it.  A null or
    empty text, and one that a tokenizer can't give back byte by byte, has no tokens.
    Every row gives one row, repeated ones too; columns of these names are replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in _LISTS]
    row = docs.select(F.struct(F.lit(0), *columns).alias("row"), _align(files)("text").alias("found"))
    names = [c for c in docs.columns if c.lower() not in _LISTS]
    return row.select(*[F.col(f"row.`{c}`").alias(c) for c in names], *[f"found.{c}" for c in _LISTS])


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in ``blocks(pairs)``, and whether no other id is linked to its second one more often."""
    counts = blocks.select(F.explode("pairs").alias("x")).groupBy("x.pair").agg(F.sum("x.n").alias("count"))
    counts = saved(counts.withColumn("b_id", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))), "token-pairs")
    return counts.join(counts.groupBy("b_id").agg(F.max("count").alias("most")), "b_id").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


_KEPT = ("doc_id", *_COUNTS, "groups_sha256")
_SCORED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint"


def _scored(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """The links of a block's texts, looked up among its pairs."""
    order = np.argsort(pairs["pair"].to_numpy())
    upto = np.concatenate([[0], np.cumsum(docs["n_links"].to_numpy())])
    packed = np.frombuffer(b"".join(docs["links"].to_pylist()), np.uint8)
    place = np.zeros((upto[-1], 4), np.uint8)
    if len(packed):
        place[:, :len(packed) // len(place)] = packed.reshape(len(place), -1)
    place = order[place.view("<u4").ravel()]
    out = docs.select(_KEPT)
    for name, column in (("n_best", "best"), ("count_sum", "count")):
        total = np.concatenate([[0], np.cumsum(pairs[column].to_numpy()[place], dtype=np.int64)])
        out = out.append_column(name, pa.array(np.diff(total[upto])))
    return out


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's groups and links between both tokenizers, and how common its links are in the corpus."""
    found = table(spark, data_dir, "documents").select("doc_id", _describe(tokenizers(spark))("text").alias("found"))
    blocks = saved(found.select("doc_id", "found.*"), "aligned-texts")
    asked = blocks.select(F.col("block").alias("asking"), F.explode("pairs.pair").alias("pair")).join(pair_counts(blocks), "pair")
    found = blocks.select(*_KEPT, "links", "block").groupBy("block").cogroup(asked.groupBy("asking")).applyInArrow(_scored, _SCORED)
    return found.select("doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256")
