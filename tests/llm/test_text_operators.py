"""Operators on texts, against plain Python versions, on small made-up texts with odd rows."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from rdfloom.llm import bpe, decontamination, licenses, repeats, similarity, toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(seed=1, n=60):
    """Invented texts: random words, exact and near copies, a shared passage, and odd rows."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 6))) for _ in range(400)]
    passage = r.choices(words, k=60)
    texts = [None, "", "  \n\t ", "one", "ONE", "É İ K \u0085 x", "a b c d", "a b c d e f"]
    for i in range(n):
        text = r.choices(words, k=r.choice([3, 30, 150]))
        if i % 5 == 0:
            text[len(text) // 2:len(text) // 2] = passage
        texts.append(r.choice([" ", "  ", ",\n"]).join(text))
        if i % 7 == 0:
            text[len(text) // 2] = "CHANGED"
            texts += [" ".join(text)] * 2
    return texts + ["word " * 3000]


@pytest.fixture(scope="module")
def rows():
    return made_up()


def bag(found, *columns):
    return sorted((tuple(r[c] for c in columns) for r in found.collect()), key=str)


def test_benchmark_windows(spark, texts, rows):
    items = [(1, "  ".join(WORD.findall(rows[8])[:14]).upper()), (2, "a, b"), (3, None), (4, ""), (None, "CHANGED"), (2, "a, b")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows = {}
    for item, text in items:
        w = WORD.findall(lower(text))
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[k:k + size]), set()).add(item)
    expected = []
    for i, text in enumerate(rows):
        w, hit, names = WORD.findall(lower(text)), set(), set()
        for window, found in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= found
        expected.append((i, len(w), len(hit), sorted(str(x) for x in names if x is not None)))
    for part_bytes in (decontamination.PART_BYTES, 100):  # in one scan, and in several
        found = decontamination.find_benchmark(texts(rows), benchmark, part_bytes=part_bytes)
        assert bag(found, "doc_id", "n_words", "n_hit", "items") == sorted(expected, key=str)


def test_benchmark_passages_are_cut(spark, texts):
    passage = " ".join(f"w{i}" for i in range(12))
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    docs = texts([f"Before it, {passage}! After it come more of the words of this text, which stay as they are.", passage, "clean", None], N_Hit=["x"] * 4)
    found = decontamination.remove_benchmark(docs, benchmark)
    assert found.columns == docs.columns
    assert bag(found, "doc_id", "text") == [
        (0, "Before it, ! After it come more of the words of this text, which stay as they are."), (2, "clean"), (3, None)]


def test_similar_texts(texts, rows):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = similarity.link_texts(texts(rows, Component_ID=["x"] * len(rows)))
    assert bag(found, "doc_id", "n_shingles", "component_id") == sorted(((i, len(s), group[i]) for i, s in enumerate(sets)), key=str)
    assert similarity.keep_one(texts(rows)).count() == len(set(group))


@pytest.mark.parametrize("size", [3, 8, 20, 60, 170, 600])
def test_sets_at_the_threshold_share_a_signature(size):
    import numpy as np
    rng = np.random.default_rng(size)
    for _ in range(100):
        both = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        other = rng.integers(0, 1 << 63, size // 4, dtype=np.uint64)
        cut = rng.integers(0, len(other) + 1)
        a, b = np.concatenate([both, other[:cut]]), np.concatenate([both, other[cut:]])
        assert set(similarity.signatures(a).tolist()) & set(similarity.signatures(b).tolist())


def test_repeated_passages(texts, rows):
    split = [(t or "").encode().split() for t in rows]
    count = Counter(tuple(w[k:k + 35]) for w in split for k in range(len(w) - 34))
    expected = []
    for i, w in enumerate(split):
        gone = {k + d for k in range(len(w) - 34) if count[tuple(w[k:k + 35])] > 1 for d in range(35)}
        expected.append((i, len(w), len(gone), [x.decode() for k, x in enumerate(w) if k not in gone]))
    found = repeats.remove_repeats(texts(rows)).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, [x.decode() for x in (r.text or "").encode().split()]) for r in found), key=str) == sorted(expected, key=str)


def test_license_phrases(texts, rows):
    notices = ["Under the MIT License: under the mit license", "Apache License, Version 2.0; CC-BY-NC", "the MIT licence", "mit der license", "sous ümit license",
               "GNU General Public License, version 3"]
    expected = []
    for i, text in enumerate(notices + rows):
        w = WORD.findall(lower(text))
        at = [k for p in licenses.BASE for k in range(len(w)) if w[k:k + len(p.split())] == p.split()]
        expected.append((i, len(w), sorted(at)))
    found = licenses.scan_licenses(texts(notices + rows))
    assert bag(found, "doc_id", "n_words", "starts") == sorted(expected, key=str)
    labels = {r.doc_id: r.labels for r in found.where("doc_id < 6").collect()}
    assert labels[0] == ["mit"] and labels[1] == ["apache-2", "cc-by-nc"] and labels[5] == ["gpl-3"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_those_of_whole_texts(spark, texts, rows, name):
    import os

    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    more = rows + ["unsplit" * 900, "''s're" * 700, "é" * 3000, " " * 2000, "<|endoftext|>" * 200]
    found = bpe.encode(texts(more), bpe.vocabulary(spark, path), decoded=True, piece=500)
    expected = [whole.encode(t or "", add_special_tokens=False).ids for t in more]
    assert bag(found, "doc_id", "token_ids", "decoded") == sorted(((i, x, whole.decode(x, skip_special_tokens=False)) for i, x in enumerate(expected)), key=str)


def test_corpus_is_encoded_and_decoded(spark, texts):
    import corpus_pipeline

    found = corpus_pipeline.tokenize(spark, texts(["some words here", None]), "").orderBy("doc_id").collect()
    assert found[0].token_ids and found[0].decoded.split() and found[1].token_ids == [] and found[1].decoded == ""


def test_toxicity_on_held_out_texts(spark, texts):
    # Invented insults in invented text.
    r = random.Random(4)
    words = ["".join(r.choice("aeiorstnl") for _ in range(r.randint(2, 7))) for _ in range(600)]
    toxic = [i % 4 == 0 for i in range(800)]
    made = [" ".join(r.choices(words, k=60) + ["zgrubbel", "kwarxig"][:2 * t] + r.choices(words, k=20)) for t in toxic]
    docs = texts(made)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels.where(~toxicity.held_out()))
    found = toxicity.score(docs, model).where(toxicity.held_out()).collect()
    assert sum((x.score >= toxicity.THRESHOLD) == toxic[x.doc_id] for x in found) >= 0.95 * len(found)
    odd = toxicity.score(texts([None, "", "x"]), model).collect()
    assert all(0 <= x.score < toxicity.THRESHOLD for x in odd)


def test_toxic_passage_of_ordinary_words(spark, texts):
    # Invented text, in which only the order of four common words marks a toxic one.
    r = random.Random(6)
    words = sorted({"".join(r.choice("aeiorstnl") for _ in range(r.randint(3, 7))) for _ in range(300)})
    passage = r.sample(words, 4)
    made = [" ".join(r.choices(words, k=r.randint(9, 50)) + (passage if i % 4 == 0 else r.sample(passage, 1)) + r.choices(words, k=20)) for i in range(1200)]
    docs = texts(made)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels.where(~toxicity.held_out()))
    found = [(x.doc_id % 4 == 0, x.score >= toxicity.THRESHOLD) for x in toxicity.score(docs, model).where(toxicity.held_out()).collect()]
    caught, wrong = [p for t, p in found if t], [p for t, p in found if not t]
    assert sum(caught) >= 0.7 * len(caught) and sum(wrong) <= 0.1 * len(wrong)


def test_empty_tables(spark, texts):
    docs, none = texts(["x"]).where("false"), spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.find_benchmark(docs, none).count() == 0
    assert decontamination.find_benchmark(texts(["x"]), none).first().n_hit == 0
    assert similarity.link_texts(docs).count() == repeats.remove_repeats(docs).count() == licenses.scan_licenses(docs).count() == 0
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.score(texts(["x"]), model).first().score < toxicity.THRESHOLD
    assert bpe.encode(docs, bpe.vocabulary(spark)).count() == 0


def test_digest_of_items(spark, tmp_path):
    spark.createDataFrame([(5, "a b c")], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, "b"), (9, "c")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = decontamination.contaminated_documents(spark, str(tmp_path)).first()
    assert tuple(found) == (5, 3, 2, 2, hashlib.sha256(b"10,9").hexdigest(), True)
