"""Phrase mining, against plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest
from rdfloom.llm import phrases


def _counts(rows, longest, least):
    found = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counter = found["und" if lang is None else lang]
            counter[""] += len(words)
            for k in range(1, longest + 1):
                counter.update(" ".join(words[i:i + k]) for i in range(len(words) - k + 1))
    return {(lang, p): n for lang, c in found.items() for p, n in c.items() if n >= least}


def _best(counts, best):
    scored = defaultdict(list)
    for (lang, phrase), a in counts.items():
        words = phrase.split(" ")
        longer = [p for (other, p), n in counts.items() if other == lang and n >= a and len(p) > len(phrase) and f" {phrase} " in f" {p} "]
        if len(words) < 2 or longer:
            continue
        n = counts[lang, ""]
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]
            cuts.append((1000 * a * n // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        scored[lang].append((-score, -a, phrase.encode(), (phrase, a, left, right, n, score)))
    return sorted((lang, i, *row[3]) for lang, rows in scored.items() for i, row in enumerate(sorted(rows)[:best], 1))


def _made_up(seed, n):
    """Random words with planted phrases, made up for the test."""
    r = random.Random(seed)
    fixed = ["New York City hall", "ad hoc", "é è\té", "a a a a a a", "x. y", "one\ntwo", "tail, of it"]
    rows = [("en" if i % 3 else None, " ".join(r.choice(fixed) if r.random() < 0.2 else r.choice("abcdefgh") + r.choice("ab") for _ in range(r.randrange(40)))) for i in range(n)]
    return [*rows, ("en", None), ("en", ""), (None, " .,\t"), ("xx", "New York"), ("en", "ad  HOC " * 300), ("", "one two one two")]


@pytest.mark.parametrize(("shards", "size"), [(3, 1 << 20), (2, 64)])
def test_frequent_phrases(spark, shards, size):
    """A table that is far too small costs time only."""
    rows = _made_up(shards, 150)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = phrases.frequent_phrases(docs, least=12, shards=shards, table_bytes=size)
    assert {(r.lang, r.phrase): r.n for r in found.collect()} == _counts(rows, 5, 12)


def test_collocations(spark):
    counts = _counts(_made_up(5, 400), 5, 6)
    found = spark.createDataFrame([(*k, n) for k, n in counts.items()], "lang string, phrase string, n bigint")
    for best in (5, 2_000):
        assert sorted(map(tuple, phrases.collocations(found, best).collect())) == _best(counts, best)


def test_scores_beyond_64_bits_are_exact(spark):
    rows = [("en", "", 10**15), ("en", "a", 10**9 + 7), ("en", "b", 10**9 + 9), ("en", "a b", 10**9)]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, phrase string, n bigint")).collect()
    assert found[0].score == 1000 * 10**9 * 10**15 // ((10**9 + 7) * (10**9 + 9))


def test_document_phrases(spark, tmp_path):
    rows = [(lang, t) for lang, t in _made_up(9, 60) for _ in range(9)]
    spark.createDataFrame(rows, "lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, phrases.document_phrases(spark, str(tmp_path)).collect())) == _best(_counts(rows, 5, 100), 2_000)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert phrases.document_phrases(spark, str(tmp_path)).count() == 0
