"""Licence notices found through a positional index of rare words.

A notice is a phrase of fixed words.  Its rarest words, by their inverse
document frequency in the corpus, are looked up first: few texts have them.
Their places, less their offsets in the phrase, must agree on where the phrase
would start, and there all its words are compared.  Common words such as "the"
or "by" are never looked up by themselves.

Everything is done by Spark's own functions within each row; only the word
frequencies are shuffled, one count for each word of the phrases.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.llm.tables import table

#: Phrases that every scan counts, with their labels.
BASE = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further phrases that only add labels.
MORE = {
    "the mit license": "mit",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache 2 0": "apache-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}
# Splits text into runs of letters, digits and non-ASCII characters.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """Lower-case words.  ``lower`` also changes letters outside A-Z, but only the Kelvin sign becomes
    an ASCII letter, k, which no phrase has."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _BETWEEN), "")


def word_rarity(docs: DataFrame, phrases: dict[str, str]) -> dict[str, float]:
    """Inverse document frequency of every word of the phrases, over all of ``docs``."""
    known = sorted({w for p in phrases for w in p.split()})
    found = F.array_intersect(_words("text"), F.array(*map(F.lit, known)))
    # An empty word stands for the document itself.
    counts = docs.select(F.explode(F.concat(F.array(F.lit("")), found)).alias("word")).groupBy("word").count()
    number = {r["word"]: r["count"] for r in counts.collect()}
    return {w: math.log((1 + number.get("", 0)) / (1 + number.get(w, 0))) for w in known}


def _starts(phrase: str, rarity: dict[str, float]) -> Column:
    """Where ``phrase`` starts in ``_words``, from the places of its two rarest words in ``_rare``."""
    parts = phrase.split()
    rarest = sorted(range(len(parts)), key=lambda i: (-rarity[parts[i]], i))[:2]

    def from_word(i: int) -> Column:
        places = F.filter("_rare", lambda x: x["word"] == parts[i])
        return F.transform(places, lambda x: x["place"] - i)

    agreed = F.array_intersect(from_word(rarest[0]), from_word(rarest[1]))
    same = F.array(*map(F.lit, parts))
    return F.filter(agreed, lambda s: (s >= 0) & (F.slice("_words", F.greatest(s, F.lit(0)) + 1, len(parts)) == same))


def _places(starts: Column, size: int) -> Column:
    """All word places of phrases of ``size`` words."""
    return F.flatten(F.transform(starts, lambda s: F.sequence(s, s + size - 1)))


def scan_licenses(docs: DataFrame, base: dict[str, str] = BASE, more: dict[str, str] = MORE) -> DataFrame:
    """Find licence notices in each whole ``text``.

    Phrases are given as lower-case words of two or more, joined by a space and
    without the letter k, with their labels.  Adds ``n_words``; ``starts`` (the word places,
    from 0, where base phrases start, in order); ``base_labels`` and ``labels``
    (distinct labels of base phrases and of all, sorted) and ``score``: the share of the text's places of a
    rarest licence word that belong to a notice, 0 without any.  A null text is
    empty.  Every row gives one row; columns of these names are replaced.
    """
    rarity = word_rarity(docs, base | more)
    two = {p: sorted(p.split(), key=lambda w: -rarity[w])[:2] for p in base | more}
    needed = F.array(*map(F.lit, sorted({x[0] for x in two.values()})))
    looked_up = F.array(*map(F.lit, sorted({w for x in two.values() for w in x})))
    row = F.struct(F.lit(True).alias("_"), *[f"`{c}`" for c in docs.columns])
    split = docs.select(row.alias("_row"), _words("text").alias("_words"))
    # Only texts with a phrase's rarest word get an index of places.
    places = F.filter(F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("place"))),
                      lambda x: F.array_contains(looked_up, x["word"]))
    none = F.array().cast("array<struct<word:string,place:int>>")
    indexed = split.withColumn("_rare", F.when(F.arrays_overlap("_words", needed), places).otherwise(none))
    phrases = list((base | more).items())
    found = indexed.select("_row", F.size("_words").cast("bigint").alias("_n"), "_rare",
                           F.when(F.size("_rare") > 0, F.array(*[_starts(p, rarity) for p, _ in phrases])).alias("_starts"))
    labels = [F.when(F.size(F.col("_starts")[i]) > 0, F.lit(label)) for i, (_, label) in enumerate(phrases)]
    empty = F.array().cast("array<int>")

    def listed(some: list[Column]) -> Column:
        return F.array_sort(F.array_distinct(F.array_compact(F.array(*some))))

    base_starts = F.flatten(F.slice("_starts", 1, len(base)))
    # Places of rarest words, and those that a phrase starting at the right distance accounts for.
    rare_places = F.transform(F.filter("_rare", lambda x: F.array_contains(needed, x["word"])), lambda x: x["place"])
    explained = F.flatten(F.array(*[_places(F.col("_starts")[i], len(p.split())) for i, (p, _) in enumerate(phrases)]))
    score = F.size(F.array_intersect(rare_places, explained)) / F.greatest(F.size(rare_places), F.lit(1))
    added = {
        "n_words": F.col("_n"),
        "starts": F.coalesce(F.array_sort(base_starts), empty),
        "base_labels": listed(labels[:len(base)]),
        "labels": listed(labels),
        "score": F.coalesce(F.when(F.col("_starts").isNotNull(), score), F.lit(0.0)),
    }
    kept = [c for c in docs.columns if c.lower() not in added]
    return found.select(*[F.col(f"_row.`{c}`").alias(c) for c in kept], *[v.alias(k) for k, v in added.items()])


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: places of the base phrases, labels and a score."""
    found = scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", F.size("starts").cast("bigint").alias("n_base"),
        F.array_min("starts").cast("bigint").alias("first_word"), F.array_max("starts").cast("bigint").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
