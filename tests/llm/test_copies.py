"""Exact copies, against plain Python."""

import hashlib

import numpy as np
import pytest
from rdfloom.llm import copies


def _fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _expected(rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(_fold(text), []).append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(
        ((i, keep[_fold(t)], len(groups[_fold(t)]), i == keep[_fold(t)], hashlib.sha256(_fold(t).encode()).hexdigest()) for i, t, *_ in rows), key=str)


#: Made up for the test: equal texts in other case, letters beyond A-Z, empty and null texts, rows without an id.
ROWS = [
    (1, "One text"), (2, "ONE TEXT"), (9, "one text"), (3, "Ünder"), (4, "ünder"), (5, ""), (6, None), (7, "x" * 100_000), (8, "X" * 100_000),
    (None, "lost"), (None, "one text"), (10, "a"), (10, "a"), (11, "a\x00"), (12, " a"), *[(i, f"hot {i % 3}") for i in range(20, 90)]]


@pytest.mark.parametrize("size", [1, 7, 5_000])
def test_perfect_hash_numbers_all_digests(size):
    digests = np.frombuffer(b"".join(hashlib.sha256(b"%d" % i).digest() for i in range(size)), np.uint8).reshape(-1, 32)
    sizes, bits = copies.perfect_hash(digests)
    assert sorted(copies.slots(digests, sizes, bits)) == list(range(size))


def test_copied_documents(spark, tmp_path, monkeypatch):
    spark.createDataFrame(ROWS, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for slots, at_once in ((8_192, 16_384), (4, 5)):
        monkeypatch.setattr(copies, "SLOTS", slots)
        monkeypatch.setattr(copies, "ROWS_AT_ONCE", at_once)
        assert sorted(map(tuple, copies.copied_documents(spark, str(tmp_path)).collect()), key=str) == _expected(ROWS)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert copies.copied_documents(spark, str(tmp_path)).count() == 0


def test_a_delivery_brings_only_new_texts(spark):
    kind = "doc_id bigint, text string, Digest string, `keep_id` string"
    first = spark.createDataFrame([(1, "a", "x", None), (2, "b", "x", None)], kind)
    second = spark.createDataFrame([(3, "A", "x", "p"), (4, "c", "y", "q"), (5, "C", None, "r"), (None, "d", "z", "s"), (6, None, "e", "t"), (7, "", "f", "u")], kind)
    index = copies.extend(None, first.select("doc_id", copies.digest_of("text").alias("digest")), 2)
    kept = copies.drop_repeats(second, index, 2)
    assert kept.columns == second.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(5, "C", None, "r"), (None, "d", "z", "s"), (7, "", "f", "u")], key=str)
    assert copies.drop_repeats(second, None, 2).count() == 4
