"""One term for each entity: terms that ``owl:sameAs`` links declare equal.

Linked terms form groups.  Two steps take turns until nothing changes: every term
links its later partners, then its earlier ones, to the first term that it knows of.
The groups turn into stars around their first terms, in a number of rounds that grows
with the logarithm of the longest chain.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom.functions.terms import is_literal
from rdfloom.operators.centrality import materialize
from rdfloom.sources.store import tasks_for

SAME_AS = "<http://www.w3.org/2002/07/owl#sameAs>"
#: Links of a term from which it is joined by broadcast; no more than 10,000 terms ever are.
MANY_LINKS = 100_000


def same_as_links(triples: DataFrame) -> DataFrame:
    """The ``(a, b)`` pairs of terms that the triples declare equal."""
    return triples.where((F.col("p") == F.lit(SAME_AS)) & ~is_literal("o")).select(F.col("s").alias("a"), F.col("o").alias("b"))


def _with_first(links: DataFrame, rows: int, many: int) -> DataFrame:
    """``links(a, b)`` with ``first``: the first term among ``a`` and all its partners.

    The links of a term with very many of them stay where they are; its first term
    goes to them.
    """
    around = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("first"), F.count("*").alias("n"))
    around = materialize(around, 0)[0]
    limit = max(many, rows // 10_000)
    hot = F.broadcast(around.where(F.col("n") > limit).select("a", "first"))
    usual = links.join(hot.select("a"), "a", "left_anti").join(around.where(F.col("n") <= limit).select("a", "first"), "a")
    return usual.unionByName(links.join(hot, "a"))


def canonical_terms(links: DataFrame, many: int = MANY_LINKS) -> DataFrame:
    """``(term, canonical)`` for every term of ``links(a, b)``: the first term, in code-point order, that links lead to.

    The order, direction and repetition of links make no difference.
    """
    apart = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, rows = materialize(apart, 0)
    before = None
    for _ in count():
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        later = _with_first(both, 2 * rows, many).where("b > a").select(F.col("b").alias("a"), F.col("first").alias("b")).distinct()
        later, rows = materialize(later, 0)
        earlier = _with_first(later, rows, many)
        pairs = F.array(F.struct("a", F.col("first").alias("b")), F.struct(F.col("b").alias("a"), F.col("first").alias("b")))
        stars, rows = materialize(earlier.select(F.explode(pairs).alias("x")).select("x.a", "x.b").where("a != b").distinct(), 0)
        now = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            break
        before = now
    terms = links.select(F.explode(F.array("a", "b")).alias("term")).distinct()
    found = stars.select(F.col("a").alias("term"), F.col("b").alias("canonical"))
    return terms.join(found, "term", "left").select("term", F.coalesce("canonical", "term").alias("canonical"))


def merge_terms(triples: DataFrame, canonical: DataFrame) -> DataFrame:
    """The triples with every subject and object replaced by its canonical term, without the links themselves.

    Literals and predicates stay.  Triples that become equal count once.
    """
    literal = is_literal("o")
    rows = triples.where((F.col("p") != F.lit(SAME_AS)) | literal)
    rows = rows.join(canonical.select(F.col("term").alias("s"), F.col("canonical").alias("s_new")), "s", "left")
    rows = rows.select(F.coalesce("s_new", "s").alias("s"), "p", "o")
    linked = rows.where(~literal).join(canonical.select(F.col("term").alias("o"), F.col("canonical").alias("o_new")), "o", "left")
    merged = linked.select("s", "p", F.coalesce("o_new", "o").alias("o")).unionByName(rows.where(literal))
    return merged.repartition(tasks_for(triples), "s", "p", "o").distinct()
