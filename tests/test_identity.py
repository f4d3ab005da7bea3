"""Merging of entities that links declare equal, against plain Python."""

from __future__ import annotations

import random

import pytest

from rdfloom.operators.identity import SAME_AS, canonical_terms, merge_terms, same_as_links


def _groups(links):
    first = {x: x for link in links for x in link}
    for a, b in links:
        low, high = sorted((first[a], first[b]))
        first = {k: low if v == high else v for k, v in first.items()}
    return first


def _links():
    """A long chain in random order, a star, a cycle, repeated links, a self-link and random pairs."""
    r = random.Random(1)
    chain = [f"<c{i:03}>" for i in range(70)]
    r.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [("<m>", f"<star{i}>") for i in range(60)]
    links += [("<x1>", "<x2>"), ("<x2>", "<x3>"), ("<x3>", "<x1>"), ("<x1>", "<x2>"), ("<self>", "<self>"), ("_:b", "<é>"), ("<é>", "<\U0001F600>"), ("<￮>", "<\U0001F600>")]
    links += [(f"<r{r.randrange(60)}>", f"<r{r.randrange(60)}>") for _ in range(40)]
    return [link if r.random() < 0.5 else link[::-1] for link in links]


@pytest.mark.parametrize("many", [100_000, 5])
def test_canonical_terms(spark, many):
    """Terms with many links are joined in another way, to the same end."""
    links = _links()
    found = canonical_terms(spark.createDataFrame(links, "a string, b string"), many)
    assert {r.term: r.canonical for r in found.collect()} == _groups(links)


def test_merged_triples(spark):
    rows = [("<b>", SAME_AS, "<a>"), ("<a>", SAME_AS, '"a"'), ("<b>", "<p>", "<c>"), ("<a>", "<p>", "<c>"), ("<x>", "<b>", "<b>"), ("<x>", "<q>", '"<b>"'), ("<y>", "<type>", "<b>")]
    triples = spark.createDataFrame(rows, "s string, p string, o string")
    found = merge_terms(triples, canonical_terms(same_as_links(triples)))
    assert sorted(map(tuple, found.collect())) == sorted(
        [("<a>", SAME_AS, '"a"'), ("<a>", "<p>", "<c>"), ("<x>", "<b>", "<a>"), ("<x>", "<q>", '"<b>"'), ("<y>", "<type>", "<a>")])


def test_no_links(spark):
    triples = spark.createDataFrame([("<a>", "<p>", "<b>")], "s string, p string, o string")
    assert merge_terms(triples, canonical_terms(same_as_links(triples))).collect() == triples.collect()
