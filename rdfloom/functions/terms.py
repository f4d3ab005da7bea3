"""Column expressions over RDF terms in their N-Triples spelling.

Every term is an opaque string: IRIs keep their angle brackets, literals keep
their quotes, language tags and datatypes, blank nodes start with ``_:``.  All
functions here return ``Column`` expressions, so they run inside Spark's
generated code and never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one predicate with a built-in meaning: class membership.
RDF_TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"

# Storage keys are capped so that a folder name stays well below the usual
# 255-byte limit of file systems and object stores.
MAX_KEY_LEN = 128


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c) -> Column:
    """Trim spaces and tabs (and nothing else) from both ends."""
    return F.btrim(_col(c), F.lit(" \t"))


def bracket_bare_iri(c) -> Column:
    """A bare token starting with ``http`` gains angle brackets."""
    c = _col(c)
    return F.when(c.startswith("http"), F.concat(F.lit("<"), c, F.lit(">"))).otherwise(c)


def normalize_term(c) -> Column:
    """Trim spaces and tabs, then bracket a bare ``http`` IRI."""
    return bracket_bare_iri(trim_blanks(c))


def is_literal(c) -> Column:
    return _col(c).startswith('"')


def is_variable(c) -> Column:
    return _col(c).startswith("?")


def strip_brackets(c) -> Column:
    """``<iri>`` becomes ``iri``; literals and blank nodes are left alone."""
    c = _col(c)
    return F.when(
        c.startswith("<") & c.endswith(">") & (F.length(c) >= 2),
        c.substr(F.lit(2), F.length(c) - 2),
    ).otherwise(c)


def triple_kind(p="p", o="o") -> Column:
    """``type`` for rdf:type triples, else ``literal`` for a quoted object, else ``link``."""
    return (
        F.when(_col(p) == F.lit(RDF_TYPE), F.lit("type"))
        .when(is_literal(o), F.lit("literal"))
        .otherwise(F.lit("link"))
    )


def simple_predicate_name(c) -> Column:
    """Folder name used by the classic layout: non-alphanumerics to ``_``, lower case.

    Distinct predicates can share this name (``a-b``, ``a_b``, ``A_b``); it is
    kept only to report such collisions.
    """
    return F.lower(F.regexp_replace(_col(c), "[^A-Za-z0-9]", "_"))


def predicate_key(c) -> Column:
    """Path-safe, collision-free storage key for a predicate.

    A readable prefix (the simple name, without the common ``http`` noise and
    shortened) followed by ``_`` and the first 24 hex digits of the SHA-256 of
    the exact predicate.  The key uses only ``a-z0-9_``, is at most
    ``MAX_KEY_LEN`` characters and depends on nothing but the predicate.
    """
    c = _col(c)
    readable = F.regexp_replace(simple_predicate_name(c), "_+", "_")
    readable = F.regexp_replace(readable, "^_?https?_", "")
    readable = F.regexp_replace(readable, "^_+|_+$", "")
    readable = F.substring(readable, -(MAX_KEY_LEN - 30), MAX_KEY_LEN - 30)
    digest = F.substring(F.sha2(c, 256), 1, 24)
    return F.concat(F.when(readable == "", F.lit("p")).otherwise(readable), F.lit("_"), digest)


def triple_digest() -> Column:
    """A digest of 128 bits that stands for a triple where only equality counts; null if a term is.

    It is much shorter than the terms.  Subjects and predicates hold no blank, so
    different triples never share a text.
    """
    return F.unhex(F.md5(F.concat("s", F.lit(" "), "p", F.lit(" "), "o")))
