"""Basic graph pattern matching over a triple table.

A pattern is a 3-tuple of terms.  A term starting with ``?`` is a variable,
named by the whole term and case-sensitive (``?x`` and ``?X`` differ); every
other term is a constant compared by exact string equality.  Constants are
always passed to Spark as literals, never pasted into SQL text, so quotes,
apostrophes, ``?`` and ``#`` inside them are harmless.

Spark column names are case-insensitive, so variables are carried in
positional columns ``v0``, ``v1``, ... and renamed only at the end.

Each pattern becomes a filtered, projected scan of the triple table (filters
reach the Parquet reader).  Patterns are then inner-joined on the variables
they share.  The order of joins is chosen greedily: start from the most
selective pattern, take next any pattern whose variables are all bound, else
one connected to what is already joined, and only then a cross product.  A
pattern without variables is an existence test applied as a semi-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rdfloom.functions.terms import RDF_TYPE

Pattern = tuple[str, str, str]
POSITIONS = ("s", "p", "o")


def is_var(term: str) -> bool:
    return term.startswith("?")


def variables_of(patterns: Sequence[Pattern]) -> list[str]:
    """Variables in order of first appearance."""
    seen: list[str] = []
    for pattern in patterns:
        for term in pattern:
            if is_var(term) and term not in seen:
                seen.append(term)
    return seen


def _and(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def match_pattern(triples: DataFrame, pattern: Pattern, names: dict[str, str] | None = None) -> DataFrame:
    """Distinct solutions of a single pattern.

    Columns are the pattern's variables, in order, named by ``names`` (default:
    positional ``v0``...).  A variable repeated in the pattern (``?x p ?x``)
    becomes an equality filter and one column.  Because the triple table is a
    set, the solutions are distinct without a further ``distinct()``.
    """
    if names is None:
        names = {v: f"v{i}" for i, v in enumerate(variables_of([pattern]))}
    conds: list[Column] = []
    first_pos: dict[str, str] = {}
    for pos, term in zip(POSITIONS, pattern):
        if is_var(term):
            if term in first_pos:
                conds.append(F.col(pos) == F.col(first_pos[term]))
            else:
                first_pos[term] = pos
        else:
            conds.append(F.col(pos) == F.lit(term))
    df = triples.where(_and(conds)) if conds else triples
    return df.select(*[F.col(pos).alias(names[v]) for v, pos in first_pos.items()])


def selectivity_rank(pattern: Pattern) -> int:
    """Static guess of how few rows a pattern matches (lower is fewer).

    A constant entity (subject, or object of a non-type predicate) pins a
    handful of triples; a class scan can be a large share of the graph; a
    predicate scan or a full scan is larger still.
    """
    s, p, o = pattern
    consts = [not is_var(t) for t in pattern]
    if all(consts):
        return 0
    if consts[0] or (consts[2] and p != RDF_TYPE):
        return 1
    if consts[2]:
        return 2
    if consts[1]:
        return 3
    return 4


def join_order(patterns: Sequence[Pattern]) -> list[int]:
    """Order in which to join the non-ground patterns (indices into ``patterns``)."""
    todo = [i for i, pat in enumerate(patterns) if any(is_var(t) for t in pat)]
    # The same pattern written twice matches as once.
    unique: list[int] = []
    for i in todo:
        if all(patterns[i] != patterns[j] for j in unique):
            unique.append(i)
    todo = unique
    order: list[int] = []
    bound: set[str] = set()

    def key(i: int) -> tuple[int, int]:
        return (selectivity_rank(patterns[i]), i)

    while todo:
        vars_of = {i: {t for t in patterns[i] if is_var(t)} for i in todo}
        covered = [i for i in todo if vars_of[i] <= bound]
        connected = [i for i in todo if vars_of[i] & bound]
        pick = min(covered or connected or todo, key=key)
        order.append(pick)
        bound |= vars_of[pick]
        todo.remove(pick)
    return order


def exists_pattern(triples: DataFrame, pattern: Pattern) -> DataFrame:
    """At most one row with no columns: present iff the ground triple is in the table."""
    s, p, o = pattern
    return triples.where(
        (F.col("s") == F.lit(s)) & (F.col("p") == F.lit(p)) & (F.col("o") == F.lit(o))
    ).select().limit(1)


def match(triples: DataFrame, patterns: Sequence[Pattern], select: Sequence[str] | None = None,
          scans: Sequence[DataFrame] | None = None) -> tuple[DataFrame, list[str]]:
    """Solutions of a conjunction of patterns.

    Returns ``(solutions, variables)``: one column per variable, positional
    names ``v0``..., with ``variables[i]`` the variable in column ``vi``.  With
    ``select``, columns are cut to those variables and repeats are kept (a
    bag).  ``scans`` optionally gives, per pattern, the table it must read
    (for example one slice of a partitioned layout); by default every pattern
    reads ``triples``.
    """
    patterns = [tuple(p) for p in patterns]
    variables = variables_of(patterns)
    names = {v: f"v{i}" for i, v in enumerate(variables)}
    sources = list(scans) if scans is not None else [triples] * len(patterns)

    result: DataFrame | None = None
    bound: list[str] = []
    for i in join_order(patterns):
        part = match_pattern(sources[i], patterns[i], names)
        cols = [names[v] for v in variables_of([patterns[i]])]
        if result is None:
            result = part
        else:
            shared = [c for c in cols if c in bound]
            result = result.join(part, on=shared, how="inner") if shared else result.crossJoin(part)
        bound.extend(c for c in cols if c not in bound)

    if result is None:
        # Only ground patterns: one empty solution, kept if every triple exists.
        result = sources[0].sparkSession.range(1).select()
    for i, pat in enumerate(patterns):
        if not any(is_var(t) for t in pat):
            result = result.join(exists_pattern(sources[i], pat), how="left_semi")

    if select is not None:
        keep = [v for v in dict.fromkeys(select) if v in names]
        result = result.select(*[names[v] for v in keep])
        remap = {names[v]: f"v{j}" for j, v in enumerate(keep)}
        result = result.select(*[F.col(old).alias(new) for old, new in remap.items()])
        return result, list(keep)
    return result.select(*[names[v] for v in variables]), variables


def solutions(triples: DataFrame, patterns: Sequence[Pattern], columns: Sequence[str],
              select: Sequence[str] | None = None) -> DataFrame:
    """``match`` with the variables renamed to ``columns`` (in variable order)."""
    df, variables = match(triples, patterns, select)
    if len(columns) != len(variables):
        raise ValueError(f"expected {len(variables)} column names for {variables}")
    return df.select(*[F.col(f"v{i}").alias(c) for i, c in enumerate(columns)])


def bindings_column(variables: Sequence[str]) -> Column:
    """A ``map<string,string>`` from each variable name (with ``?``) to its term."""
    if not variables:
        return F.create_map().cast("map<string,string>")
    args: list[Column] = []
    for i, v in enumerate(variables):
        args.extend([F.lit(v), F.col(f"v{i}")])
    return F.create_map(*args)


def join_solutions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Natural join of two solution tables; a cross product if no column is shared."""
    shared = [c for c in left.columns if c in right.columns]
    return left.join(right, on=shared, how="inner") if shared else left.crossJoin(right)


def count_matches(triples: DataFrame, patterns: Sequence[Pattern], select: Sequence[str] | None = None) -> DataFrame:
    """Number of solutions as a one-row ``n_solutions`` table."""
    df, _ = match(triples, patterns, select)
    return df.agg(F.count(F.lit(1)).alias("n_solutions"))
