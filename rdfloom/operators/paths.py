"""Property paths: which terms a chain of predicates of any length connects.

A path is put together from single predicates::

    cites, author = step("<.../cites>"), step("<.../authoredBy>")
    cites / author        # first one, then the other
    cites | author        # either
    ~author               # backwards
    cites.repeated()      # once or more
    cites.maybe_repeated()  # any number of times, also none

It is followed in rounds of joins.  The rows ``(start, term)`` say how far each start
has come; every step joins them with one predicate's triples and keeps each pair once,
so the number of ways between two terms makes no difference.  A repetition goes on
from new pairs only, until there are none.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom.operators.centrality import materialize

#: Rounds of a repetition after which the tables of its rounds are written as one.
ROUNDS_TOGETHER = 8


class Path:
    """A path expression; see the module's description for how to build one."""

    def __truediv__(self, other: Path) -> Path:
        return Chain(self, other)

    def __or__(self, other: Path) -> Path:
        return Choice(self, other)

    def __invert__(self) -> Path:
        raise NotImplementedError

    def repeated(self) -> Path:
        return Repeat(self, False)

    def maybe_repeated(self) -> Path:
        return Repeat(self, True)


@dataclass(frozen=True)
class Step(Path):
    predicate: str
    backwards: bool = False

    def __invert__(self) -> Path:
        return Step(self.predicate, not self.backwards)


@dataclass(frozen=True)
class Chain(Path):
    first: Path
    second: Path

    def __invert__(self) -> Path:
        return Chain(~self.second, ~self.first)


@dataclass(frozen=True)
class Choice(Path):
    first: Path
    second: Path

    def __invert__(self) -> Path:
        return Choice(~self.first, ~self.second)


@dataclass(frozen=True)
class Repeat(Path):
    path: Path
    or_none: bool

    def __invert__(self) -> Path:
        return Repeat(~self.path, self.or_none)


def step(predicate: str) -> Path:
    """The path along one predicate, from subject to object."""
    return Step(predicate)


def _follow(triples: DataFrame, path: Path, rows: DataFrame | None) -> DataFrame:
    """Distinct ``(start, term)`` after ``path``, from where ``rows`` stand; from everywhere if there are none."""
    if isinstance(path, Step):
        ends = ("o", "s") if path.backwards else ("s", "o")
        links = triples.where(F.col("p") == F.lit(path.predicate)).select(F.col(ends[0]).alias("term"), F.col(ends[1]).alias("next"))
        if rows is None:
            return links.toDF("start", "term")
        return rows.join(links, "term").select("start", F.col("next").alias("term")).distinct()
    if isinstance(path, Choice):
        return _follow(triples, path.first, rows).unionByName(_follow(triples, path.second, rows)).distinct()
    if isinstance(path, Chain):
        if rows is None and isinstance(path.first, Repeat) and path.first.or_none:
            # Without this, every term of the graph would be a start.
            return _follow(triples, path.second | Repeat(path.first.path, False) / path.second, None)
        return _follow(triples, path.second, _follow(triples, path.first, rows))
    found = _repeat(triples, path.path, rows)
    if not path.or_none:
        return found
    if rows is None:
        rows = triples.select(F.explode(F.array("s", "o")).alias("start")).distinct().select("start", F.col("start").alias("term"))
    return rows.unionByName(found).distinct()


def _repeat(triples: DataFrame, path: Path, rows: DataFrame | None) -> DataFrame:
    new, n = materialize(_follow(triples, path, rows), 0)
    rounds = [new]
    while n:
        seen = reduce(DataFrame.unionByName, rounds)
        new, n = materialize(_follow(triples, path, new).join(seen, ["start", "term"], "left_anti"), 0)
        rounds.append(new)
        if len(rounds) > ROUNDS_TOGETHER:
            rounds = [materialize(reduce(DataFrame.unionByName, rounds), 0)[0]]
    return reduce(DataFrame.unionByName, rounds)


def match_path(triples: DataFrame, path: Path, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct ``(start_term, end_term)`` that ``path`` connects; ``start`` and ``end`` are terms or open.

    With one end given, only what can be reached from there is read.  A path that may
    have no step connects a given term with itself, also one that no triple names;
    with both ends open, it does so for every subject and object.
    """
    given = end if start is None else start
    rows = None
    if given is not None:
        rows = triples.sparkSession.range(1).select(F.lit(given).alias("start"), F.lit(given).alias("term"))
    if start is None and end is not None:
        return _follow(triples, ~path, rows).select(F.col("term").alias("start_term"), F.col("start").alias("end_term"))
    found = _follow(triples, path, rows).toDF("start_term", "end_term")
    return found if end is None else found.where(F.col("end_term") == F.lit(end))
