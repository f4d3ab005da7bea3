"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled documents: one holds the
common words of ordinary text, the other holds them too, after words and
passages that toxic text uses far more often.  Every window of a few words is
compressed with both.  Where the toxic dictionary saves bytes, the window holds
something that only toxic text taught it, or something spelled like it: a toxic
word, or ordinary words in an order that only toxic text has.  A logistic curve
turns a document's savings into a score between 0 and 1.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.llm.tables import saved, table, with_columns
from rdfloom.llm.words import ALNUM, Words, slices, words

WINDOW = 8
#: Letters of a word that count as its stem.
STEM = 5
#: Log-likelihood ratio from which a word counts as toxic.
LEAST_GAIN = 10
#: The same for a passage.  There are far more of them, so more are frequent in toxic text by chance.
LEAST_PASSAGE_GAIN = 25
ORDINARY_BYTES = 32_768
TOXIC_BYTES = 8_192
#: Words and bytes of the toxic passages in the dictionary.
PASSAGE = (2, 3, 4)
PASSAGES_BYTES = 16_384
#: Most labelled documents of each kind that a model is fitted on.
MOST_TOXIC, MOST_ORDINARY = 6_000, 10_000
THRESHOLD = 0.3
#: Savings of a window, in bytes, from which it is counted.
_STEPS = (3, 5, 8)
_SAVINGS = "struct<windows:bigint,most:int,over:array<int>>"

# A character is spread over three bytes that share nothing with another's, so
# that an unmatched one costs three bytes and short matches are worth their cost.
_WIDE = np.random.default_rng(5).permuted(np.tile(np.arange(256, dtype=np.uint8), (3, 1)), axis=1).T.copy()


class Model(NamedTuple):
    """Dictionary texts and the weights of the logistic curve."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()


def _spaced(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """A space, then all words, lower case, each with a space after it; and where each word starts."""
    size = w.end - w.start + 1
    start = np.concatenate([[1], 1 + np.cumsum(size)])
    source = np.arange(start[-1] - 1) + np.repeat(w.start - start[:-1] + 1, size)
    text = np.full(start[-1], 32, np.uint8)
    text[1:] = ALNUM.folded[w.data[np.minimum(source, len(w.data) - 1)]]
    text[start - 1] = 32
    return text, start


class Distance:
    """Compresses windows with both dictionaries."""

    def __init__(self, model: Model):
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=17, chain_log=16, search_log=4, min_match=6, target_length=32,
            strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_dict_id=False, write_checksum=False)
        self.compressors = []
        for text in (model.ordinary, model.toxic + model.ordinary):
            wide = _WIDE[np.frombuffer(b" " * 8 + text, np.uint8)].tobytes()
            known = zstandard.ZstdCompressionDict(wide, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=known, compression_params=settings))

    def savings(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """For each window, its text and the bytes that the toxic dictionary saves."""
        first = np.flatnonzero(w.place() % WINDOW == 0)
        if not len(first):
            return first, first
        text, start = _spaced(w)
        owner = w.text_of_word()[first]
        begin = start[first] - 1
        end = start[np.minimum(first + WINDOW, w.first[owner + 1])]
        places = np.stack([begin, end - begin], 1).astype(np.uint64) * np.uint64(_WIDE.shape[1])
        windows = zstandard.BufferWithSegments(_WIDE[text].tobytes(), places.tobytes())
        sizes = [np.fromiter(map(len, c.multi_compress_to_buffer(windows, threads=1)), np.int64, len(first)) for c in self.compressors]
        return owner, sizes[0] - sizes[1]


def _measure(model: Model):
    @F.arrow_udf(_SAVINGS)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        distance = Distance(model)
        for texts in batches:
            windows, most, over = [], [], []
            for part in slices(texts, 1 << 20):
                owner, saving = distance.savings(words(part, ALNUM))
                top = np.zeros(len(part), np.int32)
                np.maximum.at(top, owner, saving.astype(np.int32))
                windows.append(np.bincount(owner, minlength=len(part)))
                most.append(top)
                over.append(np.stack([np.bincount(owner, saving >= s, len(part)) for s in _STEPS], 1).astype(np.int32))
            n = sum(map(len, most))
            flat = np.concatenate([np.empty((0, len(_STEPS)), np.int32), *over]).ravel()
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.int64), *windows]), pa.int64()),
                 pa.array(np.concatenate([np.empty(0, np.int32), *most]), pa.int32()),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(_STEPS), pa.int32()), pa.array(flat, pa.int32()))],
                ["windows", "most", "over"])

    return measure.asNondeterministic()


def _features(found: str) -> list[Column]:
    """What the logistic curve weighs: savings of the best window and how many windows save much."""
    return [F.lit(1.0), F.least(F.col(f"{found}.most"), F.lit(20)) / 10.0,
            *[F.log1p(F.col(f"{found}.over")[i].cast("double")) for i in range(len(_STEPS))],
            F.log1p(F.col(f"{found}.windows").cast("double")) / 5]


def _toxic_terms(counts: DataFrame, t_all: int, o_all: int, least: float) -> DataFrame:
    """Terms of ``counts(term, t, o)`` that toxic text has far more often than ordinary text lets expect, best first."""
    both = F.col("t") + F.col("o")
    gain = (F.col("t") * F.log(F.col("t") * (t_all + o_all) / (both * t_all))
            + F.when(F.col("o") > 0, F.col("o") * F.log(F.col("o") * (t_all + o_all) / (both * o_all))).otherwise(0.0))
    return counts.where((F.col("t") / t_all > 4 * F.col("o") / o_all) & (gain > least)).orderBy(-gain, -F.length("term"), "term")


def _dictionaries(labelled: DataFrame) -> Model:
    """Choose the words and passages of both dictionaries.

    A term counts once for each pair of neighbours it stands between, so that
    copies of a document add little.  Toxic terms are those with a count far
    above what ordinary text lets expect (by the likelihood ratio).  Passages
    with a toxic word are left out: the word alone gives them away.
    """
    folded = F.translate("text", ascii_uppercase, ascii_lowercase)
    split = F.filter(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda x: x != "")
    near = labelled.select("toxic", F.concat(F.array(F.lit("")), split, F.array(F.lit(""))).alias("w"))
    places = near.where("size(w) > 2").select("toxic", "w", F.posexplode("w").alias("i", "word")).where("i > 0 and i < size(w) - 1")
    context = places.select("toxic", F.explode(F.array("word", F.left("word", F.lit(STEM)))).alias("term"),
                            F.xxhash64(F.expr("w[i - 1]"), F.expr("w[i + 1]")).alias("near"))
    number = (F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("o"))
    counts = saved(context.distinct().groupBy("term").agg(*number).where("t + o > 1"), "toxic-words")
    total = counts.agg(F.sum("t"), F.sum("o")).first()
    t_all, o_all = max(total[0] or 0, 1), max(total[1] or 0, 1)
    toxic = [r["term"] for r in _toxic_terms(counts, t_all, o_all, LEAST_GAIN).limit(TOXIC_BYTES // 4).collect()]
    ordinary = [r["term"] for r in counts.where("o > 0").orderBy(-F.col("o"), "term").limit(ORDINARY_BYTES // 2).collect()]

    # Only passages that several toxic places share are looked up in ordinary text.
    passages = F.array(*[F.struct(F.expr(f"concat_ws(' ', slice(w, i + 1, {n}))").alias("term"), F.xxhash64(F.expr("w[i - 1]"), F.expr(f"w[i + {n}]")).alias("near"))
                         for n in PASSAGE])
    ends = near.where(f"size(w) > {max(PASSAGE) + 1}").select("toxic", "w", F.explode(F.expr(f"sequence(1, size(w) - {max(PASSAGE) + 1})")).alias("i"))
    found = ends.select("toxic", F.explode(passages).alias("x")).select("toxic", "x.term", "x.near")
    shared = saved(found.where("toxic = 1").distinct().groupBy("term").agg(F.count("*").alias("n")).where("n > 2").select("term"), "toxic-passages")
    counts = found.join(shared, "term", "left_semi").distinct().groupBy("term").agg(*number)
    known = set(toxic)
    rows = _toxic_terms(counts, t_all, o_all, LEAST_PASSAGE_GAIN).limit(PASSAGES_BYTES).collect()
    longer = [r["term"] for r in rows if known.isdisjoint(x for w in r["term"].split(" ") for x in (w, w[:STEM]))]

    def text(terms: list[str], most: int) -> bytes:
        size = list(accumulate(len(x.encode()) + 1 for x in terms))
        return " ".join(["", *reversed(terms[:bisect_right(size, most)]), ""]).encode()

    return Model(text(ordinary, ORDINARY_BYTES), text(longer, PASSAGES_BYTES) + text(toxic, TOXIC_BYTES))


def fit(docs: DataFrame, labels: DataFrame, most_toxic: int = MOST_TOXIC, most_ordinary: int = MOST_ORDINARY) -> Model:
    """Fit a model on ``labels(doc_id, toxic)`` of ``docs(doc_id, text)``.

    At most ``most_toxic`` and ``most_ordinary`` labelled documents are used,
    chosen by a hash of their id.  Labels that are null are left out; of
    several labels of one document the highest counts.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    number = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
              for k, n in ((1, most_toxic), (0, most_ordinary))]
    labelled = saved(docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id"), "toxic-labelled")
    model = _dictionaries(labelled)
    found = labelled.withColumn("found", _measure(model)("text")).select("toxic", F.array(*_features("found")).alias("x"))
    rows = found.toPandas()
    if not len(rows):
        return model._replace(weights=(-3.0, *[0.0] * (len(_STEPS) + 2)))
    x, y = np.stack(rows["x"]).astype(float), rows["toxic"].to_numpy(float)
    share = np.where(y == 1, number.get(1, 0) / max(1, y.sum()), number.get(0, 0) / max(1, (1 - y).sum()))
    return model._replace(weights=tuple(_logistic(x, y, share / share.mean())))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + ridge * w
        w -= np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + ridge * np.eye(len(w)), slope)
    return w


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1, higher: toxic likelier) of each whole ``text``.

    A null or empty text scores like one whose windows save nothing.  Every row
    gives one row; a column named ``score`` is replaced.
    """
    found = docs.withColumn("_found", _measure(model)("text"))
    total = sum((f * F.lit(w) for f, w in zip(_features("_found"), model.weights, strict=True)), F.lit(0.0))
    return with_columns(found, {"score": 1 / (1 + F.exp(-total))}).drop("_found")


def held_out() -> Column:
    """True for the documents that no model learns from: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score of every document, from labels outside the held-out quarter."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(docs, table(spark, data_dir, "labels").where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
