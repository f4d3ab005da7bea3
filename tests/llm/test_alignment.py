"""Alignment of two tokenizers, against plain Python over whole texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from rdfloom.llm import alignment
from tokenizers import Tokenizer

#: Made up for the test: odd white space, marks of both vocabularies, letters of several bytes, contractions, special tokens as text.
TEXTS = [
    "The cat sat on the mat.", "  two  blanks \n and\t\ttabs  ", "", None, " ", "\n", "a b 　c", "don't I'll WE'VE", "<|endoftext|> and <s> </s> <unk> <0x41>",
    "a ▁ mark", "Füße ΑΒΓ дом 漢字 🎉🎉", "x" * 3_000, "a" + " " * 5_000 + "\n" * 3_000 + "b", "1234 567,890.12", "The cat sat on the mat.", "\x00 \x1c a \x85b", "end ", "word " * 500, "a\r\n b   c ​ d ﻿ e"]


def _expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = alignment._byte_letters()
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        x = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else []
        y = [(i, bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)] if text else []
        if b"".join(t for _, t in x) != whole or b"".join(t for _, t in y) != whole:
            x = y = []
        spans = [[], []]
        for side, tokens in enumerate((x, y)):
            at = 0
            for i, raw in tokens:
                spans[side].append((i, at, at + len(raw)))
                at += len(raw)
        links = [(i, j) for i, s, e in spans[0] for j, u, v in spans[1] if s < v and u < e]
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [[[i for i, s, e in side if low <= s and e <= high] for side in spans] for low, high in zip([0, *ends], ends, strict=False)]
        found.append((len(x), len(y), groups, links))
    counts = Counter(link for *_, links in found for link in links)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    out = []
    for i, (n_a, n_b, groups, links) in enumerate(found):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((i, n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                    hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return out


def test_shared_cuts():
    r = random.Random(3)
    for _ in range(200):
        a, b = (np.array(sorted(r.sample(range(60), r.randrange(1, 40)))) for _ in range(2))
        low = r.randrange(len(a))
        found = alignment.shared_cuts(a, b, np.array([0, low]), np.array([low, len(a)]))
        assert found.tolist() == [i for i, x in enumerate(a) if x in b]


def test_long_texts_are_cut_where_no_token_lies(monkeypatch):
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as b:
        encoders = alignment.Encoders(a.read(), b.read())
    r = random.Random(6)
    texts = [t for t in TEXTS if t] + ["".join(r.choice("ab AB.,'\n é9  ") for _ in range(80)) for _ in range(300)]
    whole = encoders.encode(texts)
    monkeypatch.setattr(alignment, "PIECE", 3)
    for x, y in zip(whole, encoders.encode(texts), strict=True):
        assert [i.tolist() for i in x] == [i.tolist() for i in y]


def test_aligned_documents(spark, tmp_path):
    r = random.Random(4)
    texts = TEXTS + ["".join(r.choice("ab AB.,'\n é▁9") for _ in range(r.randrange(60))) for _ in range(150)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, alignment.aligned_documents(spark, str(tmp_path)).collect()))
    expected = _expected(texts)
    assert [x for x in found if x not in expected] == []
    assert len(found) == len(texts)


def test_align_keeps_other_columns(spark, texts):
    docs = texts(["The cats", None], A_ids=["x", "y"], row=["p", "q"], found=["r", "s"])
    rows = alignment.align(docs, alignment.tokenizers(spark)).collect()
    assert rows[0].__fields__ == ["doc_id", "text", "row", "found", "a_ids", "b_ids", "a_sizes", "b_sizes"]
    assert (sum(rows[0].a_sizes), sum(rows[0].b_sizes)) == (len(rows[0].a_ids), len(rows[0].b_ids))
    assert rows[1].a_ids == [] and rows[1].row == "q"


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.aligned_documents(spark, str(tmp_path)).count() == 0
