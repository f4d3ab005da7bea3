"""Solution tables to CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def header_names(variables: Sequence[str]) -> list[str]:
    """CSV header names: the variable names, made unique ignoring case.

    Spark treats column names case-insensitively, so ``?x`` and ``?X`` in one
    query would clash; the later one gets its position appended.
    """
    seen: set[str] = set()
    names = []
    for i, v in enumerate(variables):
        name = v if v.lower() not in seen else f"{v}#{i + 1}"
        seen.add(name.lower())
        names.append(name)
    return names


def export_csv(solutions: DataFrame, variables: Sequence[str], path: str) -> None:
    """Write positional solution columns ``v0..`` as CSV with a header.

    Every field is quoted and quotes are doubled, so literals with quotes,
    commas and newlines survive a round trip.  Solutions without variables have
    one column, ``exists``, with a row for each.
    """
    names = header_names(variables)
    out = solutions.select(*[F.col(f"v{i}").alias(n) for i, n in enumerate(names)] or [F.lit(True).alias("exists")])
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )
