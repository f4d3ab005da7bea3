"""Queries with optional, excluded and nested groups of triple patterns.

A group lists patterns and further groups, which are applied in this order::

    required(("?x", NAME, "?name"),
             optional(("?x", PHONE, "?contact")),
             optional(("?x", ADDRESS, "?a"), optional(("?a", CITY, "?city"))),
             excluded(("?x", HEADS, "?f")))

Each group sees the variables bound so far.  An optional group extends a solution in
every way in which it holds, or leaves it as it is; variables without a value are null,
and free for later groups.  An excluded group removes the solutions for which it holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom.operators.matching import Pattern, match, variables_of


@dataclass(frozen=True)
class Group:
    kind: str
    members: tuple[Pattern | Group, ...]


def required(*members: Pattern | Group) -> Group:
    return Group("required", members)


def optional(*members: Pattern | Group) -> Group:
    return Group("optional", members)


def excluded(*members: Pattern | Group) -> Group:
    return Group("excluded", members)


def _patterns(group: Group) -> list[Pattern]:
    return [p for m in group.members for p in (_patterns(m) if isinstance(m, Group) else [m])]


@dataclass(frozen=True)
class _Solutions:
    """Solutions so far, and which of their columns can be null."""

    rows: DataFrame
    free: frozenset[str] = frozenset()


def _join(left: _Solutions, found: DataFrame, how: str) -> _Solutions:
    """Join solutions with those of some patterns; a null on the left agrees with every value."""
    rows, free = left.rows, left.free
    shared = [c for c in found.columns if c in rows.columns]
    if shared and free.issuperset(shared):
        # No variable is sure to have a value: rows with and without one are joined apart, so that each join has a key.
        c = shared[0]
        bound = _join(_Solutions(rows.where(F.col(c).isNotNull()), free - {c}), found, how)
        unbound = _join(_Solutions(rows.where(F.col(c).isNull()).drop(c), free - {c}), found, how)
        nulls = {c} if how != "inner" else set()
        return _Solutions(bound.rows.unionByName(unbound.rows, allowMissingColumns=True), bound.free | unbound.free | nulls)
    other = found.select(*[F.col(c).alias(f"found_{c}") for c in found.columns])
    same = [(F.col(c) == F.col(f"found_{c}")) | F.col(c).isNull() if c in free else F.col(c) == F.col(f"found_{c}") for c in shared]
    joined = rows.join(other, reduce(and_, same, F.lit(True)), how)
    if how == "left_anti":
        return _Solutions(joined, free)
    new = [c for c in found.columns if c not in rows.columns]
    kept = [F.coalesce(c, f"found_{c}").alias(c) if c in shared and c in free else F.col(c) for c in rows.columns]
    joined = joined.select(*kept, *[F.col(f"found_{c}").alias(c) for c in new])
    return _Solutions(joined, free | set(new) if how == "left" else free - set(shared))


def _apply(triples: DataFrame, left: _Solutions | None, group: Group, names: dict[str, str], depth: int = 0) -> _Solutions:
    """Extend solutions by all members of a group."""
    for nested, members in groupby(group.members, lambda m: isinstance(m, Group)):
        if not nested:
            found = _match(triples, list(members), names)
            left = _join(left, found, "inner") if left else _Solutions(found)
            continue
        for m in members:
            left = _add(triples, left or _Solutions(triples.sparkSession.range(1).select()), m, names, depth + 1)
    return left or _Solutions(triples.sparkSession.range(1).select())


def _match(triples: DataFrame, patterns: list[Pattern], names: dict[str, str]) -> DataFrame:
    found, variables = match(triples, patterns)
    return found.select(*[F.col(f"v{i}").alias(names[v]) for i, v in enumerate(variables)])


def _add(triples: DataFrame, left: _Solutions, group: Group, names: dict[str, str], depth: int) -> _Solutions:
    if group.kind == "required":
        return _apply(triples, left, group, names, depth)
    if not any(isinstance(m, Group) for m in group.members):
        return _join(left, _match(triples, list(group.members), names), "left" if group.kind == "optional" else "left_anti")
    # Whether a group with groups inside holds is known only at its end, so each solution carries what it was before.
    before = f"before_{depth}"
    marked = _Solutions(left.rows.withColumn(before, F.struct(F.lit(0), *left.rows.columns)), left.free)
    found = _apply(triples, marked, group, names, depth)
    rest = marked.rows.join(found.rows.select(before), before, "left_anti").drop(before)
    if group.kind == "excluded":
        return _Solutions(rest, left.free)
    new = set(found.rows.columns) - set(marked.rows.columns)
    return _Solutions(found.rows.drop(before).unionByName(rest, allowMissingColumns=True), left.free | found.free | new)


def group_solutions(triples: DataFrame, group: Group, columns: Sequence[str]) -> DataFrame:
    """Distinct solutions of a required group: ``columns`` name its variables in order of first appearance.

    Variables that only excluded groups name are always null.
    """
    variables = variables_of(_patterns(group))
    if len(columns) != len(variables):
        raise ValueError(f"expected {len(variables)} column names for {variables}")
    names = {v: f"x{i}" for i, v in enumerate(variables)}
    rows = _apply(triples, None, group, names).rows
    return rows.select(*[(F.col(x) if x in rows.columns else F.lit(None).cast("string")).alias(c)
                         for x, c in zip(names.values(), columns, strict=True)]).distinct()
