"""Shards, vectors, archives, page text and components, against plain Python versions."""

import base64
import hashlib
import math
import os
import random
import re

import numpy as np
from rdfloom.llm import extraction, sharding, vectors, warc
from rdfloom.llm.components import components


def test_components(spark):
    r = random.Random(2)
    edges = [(r.randrange(200), r.randrange(200)) for _ in range(110)] + [(i, i + 1) for i in range(300, 340)]
    group = {x: x for e in edges for x in e}
    for a, b in edges:
        low, high = sorted((group[a], group[b]))
        group = {k: low if g == high else g for k, g in group.items()}
    lone = {x for x in group if all(a == b for a, b in edges if x in (a, b))}
    found = components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {x.node: x.component for x in found.collect()} == {k: g for k, g in group.items() if k not in lone}


def test_shards_fit_unless_a_row_is_too_large(spark):
    rows = [(i, 10 + i % 90, "x") for i in range(500)] + [(7, 50, "hot")] * 400 + [(None, None, "null")] * 5 + [(1000, 9000, "large")]
    found = sharding.shard(spark.createDataFrame(rows, "k bigint, size bigint, Shard string"), "k", "size", 1000).toPandas()
    total = found.groupby("shard")["size"].agg(["sum", "size"])
    assert len(found) == len(rows)
    assert ((total["sum"] <= 1000) | (total["size"] == 1)).all()
    names = sorted(total.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))


def test_written_shards_hold_whole_rows(spark, tmp_path):
    rows = [(i % 40, "é" * (i % 7), i) for i in range(300)] + [(None, None, 300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n bigint")
    for limit in (200, 1 << 20):
        placed = sharding.shard(docs, "doc_id", "n", limit)
        found = sharding.write_shards(placed, f"{tmp_path}/{limit}")
        assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, placed.drop("shard_bytes").collect()), key=str)


def test_document_shards_are_written(spark, tmp_path):
    spark.createDataFrame([(1, "é", "x"), (2, None, "y")], "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sharding.document_shards(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(1, 2, "", 2), (2, 0, "", 2)]
    folders = {os.path.dirname(os.path.dirname(f)) for f in found.inputFiles() if "/document-shards-" in f}
    written = spark.read.parquet(*folders)
    assert sorted((r.doc_id, r.text, r.lang) for r in written.collect()) == [(1, "é", "x"), (2, None, "y")]


def test_vector_links(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    x = [(c + rng.normal(size=16) * 0.15).tolist() for c in centres for _ in range(12)]
    x += [x[0]] * 5 + [None, [], [0.0] * 16, [math.nan] * 16, [None] * 16, [math.inf] * 16, [1.0, 2.0]]
    rows = list(enumerate(x))
    good = [i for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(x[i]) / np.linalg.norm(x[i]) for i in good}
    linked = {i: {j for j in good if j != i and len(x[i]) == len(x[j]) and unit[i] @ unit[j] >= 0.9} for i, _ in rows if i in unit}
    group = {i: i for i, _ in rows}
    for _ in rows:
        group |= {i: min(group[j] for j in (i, *linked[i])) for i in linked}
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), block=20)
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == [(i, len(linked.get(i, ())), group[i]) for i, _ in rows]


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://a", "same\r\n\r\nWARC/1.1"), (1, None, "same\r\n\r\nWARC/1.1"), (2, "http://b\r\nX: y", ""), (4, "u", None), (5, "ü", "é" * 9000)]
    table = spark.createDataFrame([(i, u, h.encode() if h is not None else None) for i, u, h in pages], "record_id bigint, target_uri string, payload binary")
    warc.write_archives(table, f"{tmp_path}/archives", least_bytes=1)
    found = {int(r.record_id): r for r in warc.read_archives(spark, f"{tmp_path}/archives").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", "1"), 4: ("response", None), 5: ("response", None)}
    for i, _, text in pages:
        data = (text or "").encode()
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[i].payload_bytes == len(data)
        assert found[i].payload == (b"" if i == 3 else data)


def test_main_text():
    page = ('<body><header>Site</header><div class="cookie-notice">We use cookies, as all do.</div><div id="content"><h1>Head</h1>'
            "<p>A long <b>para</b>graph,\n with &lt;text&gt;. And more of it, here.<p>Short.<aside>see also this, that</aside>"
            '<form>Mail <input></form></div><div class="comments"><p>Great article, thanks a lot. I loved it, really, so much.</p></div></body>')
    assert extraction.main_text(page) == "Head A long paragraph, with <text>. And more of it, here. Short."
    assert extraction.main_text("") == extraction.main_text("<nav>Home</nav>") == extraction.main_text("<script>x") == ""


def test_main_text_in_several_elements():
    def prose(n, word):
        return f"<p>The {word}, as told here, goes on for a while. It ends, at last.</p>" * n

    def text(page):
        return " ".join(re.sub("<[^>]*>", " ", page).split())

    menu = "<ul><li><a href=/a>Home</a><li><a href=/b>About</a></ul>"
    for article in (
        f"<div id=content><h1>Title</h1><div class=text>{prose(9, 'story')}</div></div>",
        f"<div id=content><div class=top><h1>Title</h1></div><div class=text>{prose(9, 'story')}</div></div>",
        f"<h1>Title</h1><div><h2>One</h2>{prose(17, 'first part')}</div><div><h2>Two</h2>{prose(3, 'second part')}</div>",
        f"<div>{prose(4, 'start')}<table><tr><td>Name<td>Text<tr><td>{text(prose(90, 'cell'))}<td>x<td>y</table>{prose(4, 'end')}<p>Thanks.</p></div>",
        f"<article><h1>Title</h1>{prose(17, 'first part')}</article><article>{prose(3, 'second part')}</article>",
    ):
        assert extraction.main_text(f"<body>{menu}{article}{menu}</body>") == text(article)


def test_main_text_inside_marked_elements():
    article = "<h1>Title</h1><p>The story, as told here, goes on for a while.</p><p>It ends, at last.</p>"
    text = "Title The story, as told here, goes on for a while. It ends, at last."
    advice = "<p>Buy this, and that, and more of it. It is cheap, good and new.</p>"
    for page in (
        f"<div class='content has-sidebar'>{article}</div><div class=sidebar>{advice}</div>",
        f"<div class=no-sidebar>{article}</div>",
        f"<form action=/><nav>Home</nav>{article}<div class=main-menu>Menu</div></form><footer>{advice}</footer>",
        f"<div class=widget><article>{article}</article></div><div class=related><article>{advice}</article></div>",
        f"<nav><main>{article}</main></nav><footer>{advice * 3}</footer>",
        f"<div>{article}</div><aside><article><p>Buy this.</p></article></aside>",
        f"<div>{article}</div><div id=comments><article>{advice * 9}</article></div><div class=cookie-bar>{advice * 9}</div>",
        f"<head><title>x</title><body>{article}",
    ):
        assert extraction.main_text(page) == text, page
    section = "<div id=side-effects><h2>Side effects</h2><p>There are some, but few.</p></div>"
    assert extraction.main_text(f"<div>{article}{section}</div>") == f"{text} Side effects There are some, but few."


def test_page_texts_keep_every_row(spark):
    pages = spark.createDataFrame([(1, None), (2, "<p>a"), (2, "<p>a")], "page_id bigint, html string")
    assert sorted((r.page_id, r.text) for r in extraction.extract_text(pages).collect()) == [(1, ""), (2, "a"), (2, "a")]


def test_main_text_without_comments_and_notices():
    article = "<h1>Title</h1><p>The story, as told here, goes on for a while.</p><p>It ends, at last.</p>"
    text = "Title The story, as told here, goes on for a while. It ends, at last."
    other = "<p>Great article, thanks a lot. I loved it, really, so much.</p>"
    for name in ("user-comments", "reader-comments", "comment-body", "commentlist", "userComments", "cookie-law-info-bar", "notification", "adsbygoogle", "google-ad"):
        assert extraction.main_text(f"<div>{article}<div class='x {name}'>{other}</div></div>") == text, name
        assert extraction.main_text(f"<div>{article}</div><section id={name}>{other * 2}</section>") == text, name
    assert extraction.main_text(f"<div>{article}</div><article class=comment-body>{other}</article>") == text
    for name in ("has-comments", "comments-open", "article-and-comments", "commentary", "no-ads", "google-ad-page"):
        assert extraction.main_text(f"<div class={name}>{article}</div>") == text, name


def test_main_text_of_unclosed_tags():
    """A page's time and memory grow with its length, however deep its elements are nested."""
    for tag in ("<b>", "<div>", "<h1>", "<p><table><h1>", "</i>", "<article>"):
        found = extraction.main_text(f"{tag}word, " * 40_000)
        assert found.split() == ["word,"] * 40_000


def test_page_texts(spark, tmp_path):
    rows = [(1, "u", "<p>Ein 😀 Satz, ganz kurz.</p>"), (2, None, None), (3, "u", ""), (3, "u", "<nav>Menu</nav>")]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = sorted(map(tuple, extraction.page_texts(spark, str(tmp_path)).collect()), key=str)
    assert found == [(1, "u", "Ein 😀 Satz, ganz kurz.", len("Ein 😀 Satz, ganz kurz.")), (2, None, "", 0), (3, "u", "", 0), (3, "u", "", 0)]
