"""N-Triples lines to triples.

One regular expression, evaluated by the JVM, validates a whole line and
captures its three terms; no Python runs per row.  The grammar accepted:

* one trailing CR is dropped, then spaces and tabs are trimmed; an empty line
  or one starting with ``#`` is skipped;
* three terms separated by runs of spaces or tabs, optionally followed by
  white space and a single ``.``, and nothing else;
* terms: ``<iri>`` without white space, ``<``, ``>`` or ``"`` inside; a bare
  token starting with ``http`` (bracketed on output; as the last term a final
  ``.`` is the line's dot); a blank node ``_:`` + letters, digits, ``_``, ``-``;
  a literal ``"..."`` with backslash escapes, then ``@tag`` or ``^^<iri>``;
* the subject is an IRI or blank node, the predicate an IRI.

Terms are kept verbatim (escapes, quotes, tag case, Unicode).  Quantifiers are
possessive so that abstracts tens of thousands of characters long cannot
exhaust the regex engine's stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.functions.terms import bracket_bare_iri

_NOT_IRI_CHAR = r'[^ \t\n\x0B\f\r<>"]'
IRI_RE = "<" + _NOT_IRI_CHAR + "*+>"
BLANK_RE = r"_:[A-Za-z0-9_\-]++"
LITERAL_RE = r'"(?:[^"\\]++|\\[\s\S])*+"(?:@[A-Za-z0-9\-]++|\^\^' + IRI_RE + ")?"
BARE_RE = "http" + _NOT_IRI_CHAR + "*+"
# As the last term a bare token stops before the line's final dot.
BARE_LAST_RE = "http" + _NOT_IRI_CHAR + "*?"

LINE_RE = (
    "^(" + IRI_RE + "|" + BARE_RE + "|" + BLANK_RE + ")"
    + r"[ \t]++(" + IRI_RE + "|" + BARE_RE + ")"
    + r"[ \t]++(" + IRI_RE + "|" + BLANK_RE + "|" + LITERAL_RE + "|" + BARE_LAST_RE + ")"
    + r"(?:[ \t]*+\.)?\z"
)

SKIPPED, REJECTED, VALID = "skipped", "rejected", "valid"


# Prefix marking a line the pattern matched; no valid line can start with it.
_MATCHED = "\u0001"


def clean_line(c: Column) -> Column:
    """Drop one trailing CR, then trim spaces and tabs."""
    no_cr = F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
    return F.btrim(no_cr, F.lit(" \t"))


def parse_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Add ``status`` and the terms ``s``, ``p``, ``o`` (null unless valid).

    ``status`` is ``skipped`` (blank or comment), ``valid`` or ``rejected``.
    The input keeps all its columns, so callers can quarantine rejected lines
    with their provenance.

    The line pattern runs once per line: a matching line is rewritten to a
    marker followed by its three terms joined by single spaces.  Subject and
    predicate never contain a space, so splitting at the first two spaces
    recovers the terms, and the object keeps any spaces of a literal.  The
    result passes through a generator, which Spark doesn't copy into the
    expressions and filters that use it.
    """
    cleaned = F.col("_clean")
    skipped = (cleaned == "") | cleaned.startswith("#")
    packed = F.when(~skipped, F.regexp_replace(cleaned, LINE_RE, _MATCHED + "$1 $2 $3"))
    out = lines.withColumn("_clean", clean_line(F.col(col))).withColumn("_packed", F.explode(F.array(packed)))
    matched = F.col("_packed").startswith(_MATCHED) & ~cleaned.startswith(_MATCHED)
    status = F.when(skipped, F.lit(SKIPPED)).when(matched, F.lit(VALID)).otherwise(F.lit(REJECTED))
    out = out.withColumn("status", status).withColumn(
        "_terms", F.when(F.col("status") == VALID, F.split(F.col("_packed").substr(F.lit(2), F.length("_packed")), " ", 3))
    )
    for i, name in enumerate(("s", "p", "o")):
        out = out.withColumn(name, bracket_bare_iri(F.col("_terms").getItem(i)))
    return out.drop("_clean", "_packed", "_terms")


def triples_of(parsed: DataFrame) -> DataFrame:
    """The distinct (s, p, o) of the valid lines of ``parse_lines`` output."""
    return parsed.where(F.col("status") == VALID).select("s", "p", "o").distinct()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw N-Triples text files as a ``line`` column, with the ``file`` of each."""
    df = spark.read.text(path, wholetext=False)
    return df.select(
        F.input_file_name().alias("file"),
        F.col("value").alias("line"),
    )


def read_triples(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Load N-Triples text files: (distinct triples, rejected lines)."""
    parsed = parse_lines(read_lines(spark, path))
    rejected = parsed.where(F.col("status") == REJECTED).select("file", "line")
    return triples_of(parsed), rejected
