"""Breadth-first search and betweenness centrality as rounds of DataFrame joins.

The graph is undirected and unweighted; parallel edges are separate paths and
self-loops are ignored.  All sources advance together, one level per round:

    frontier(d) join adjacency  ->  sum path counts per node
                                ->  drop nodes seen at levels d and d-1

In an undirected graph a neighbour of a level-d node lies at level d-1, d or
d+1, so only the last two levels need to be left out, not everything visited.

Terms are long and most nodes are reached from every source, so nodes are
numbered and a row holds one node's path counts for a block of sources, one
column for each.  An edge then carries one row a level for the whole block.
Every level is written as Parquet, which cuts the lineage, lets a job survive
the loss of executors and stores absent and repeated counts in next to no space.
The edges are dealt to the executors by node once; only a level's counts move.

Betweenness follows Brandes (2001): the forward search gives hop counts and
path counts, then dependencies flow back along the shortest-path DAG one level
per round, from the deepest level to the sources.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rdfloom.operators.graph import term_dictionary
from rdfloom.sources.store import stored, workspace

# Levels between reliable checkpoints; levels in between are persisted.  Every
# level by default: deep plans of persisted levels cost more to plan than the
# checkpoint costs to write, and a lost executor then costs one level at most.
CHECKPOINT_EVERY = 1
# Sources that share a row.
BLOCK = 16
# Edges of a large graph that one task keeps.
EDGES_PER_SHARE = 1_000_000


def each(sql: str) -> list[str]:
    """An SQL expression for every source of a block: ``{i}`` is its place, ``{bit}`` its bit."""
    return [sql.format(i=i, bit=1 << i) for i in range(BLOCK)]


# The sources that a row has counts for, as bits of one number.
SLOTS = "(" + " + ".join(each("if(n{i} IS NULL, 0, {bit})")) + ")"


def adjacency(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected adjacency ``(u, v, mult)``; ``mult`` counts parallel edges, loops dropped."""
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v"))
    both = e.unionAll(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.groupBy("u", "v").agg(F.count(F.lit(1)).cast("double").alias("mult"))


def materialize(df: DataFrame, round_no: int, every: int = CHECKPOINT_EVERY) -> tuple[DataFrame, int]:
    """Materialize one round's table and count its rows.

    Every ``every`` rounds the table is checkpointed to reliable storage,
    cutting the lineage; otherwise it is persisted.  The row count is
    observed while the checkpoint is written, so it costs no extra job.
    Returns (table, rows).
    """
    if round_no % every == 0:
        workspace(df.sparkSession)
        obs = Observation()
        df = df.observe(obs, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
        return df, int(obs.get["rows"])
    df = df.persist()
    return df, df.count()


@contextmanager
def dealt(adj: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """The adjacency kept on the executors' disks by ``u``, in how many shares it says.

    Joins on ``u`` then don't move it again.  Few large shares let counts of the
    same neighbour be added up before they move.
    """
    shares = max(adj.sparkSession.sparkContext.defaultParallelism, adj.count() // EDGES_PER_SHARE)
    near = adj.repartition(shares, "u").sortWithinPartitions("u").persist(StorageLevel.DISK_ONLY)
    try:
        near.count()
        yield near, shares
    finally:
        near.unpersist()


def numbered(edges: DataFrame, sources: DataFrame, src: str, dst: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The graph with numbers for terms: ``(ids, adjacency, starts)``.

    ``ids`` has ``(term, id)`` of every node, ``starts`` has each source's
    ``(source, node, block, slot)``: its row block and its column there.
    """
    ends = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src != dst")
    sources = sources.select("source").distinct()
    terms = ends.select(F.explode(F.array("src", "dst")).alias("term")).unionAll(sources.select("source"))
    ids, _ = stored(term_dictionary(terms.distinct()))
    pairs = (
        ends.join(ids.select(F.col("term").alias("src"), F.col("id").alias("u")), "src")
        .join(ids.select(F.col("term").alias("dst"), F.col("id").alias("v")), "dst")
    )
    adj, _ = stored(adjacency(pairs, "u", "v"))
    order = term_dictionary(sources, "source").select(F.col("term").alias("source"), F.col("id").alias("n"))
    starts, _ = stored(
        order.join(ids.withColumnRenamed("term", "source"), "source")
        .select("source", F.col("id").alias("node"), F.floor(F.col("n") / BLOCK).alias("block"), (F.col("n") % BLOCK).cast("int").alias("slot"))
    )
    return ids, adj, starts


def spread(level: DataFrame, adj: DataFrame, shares: int | None, *extra: str) -> DataFrame:
    """The counts of a level's nodes carried over every edge: ``(block, node, n0..)`` of the neighbours."""
    frontier = level.withColumnRenamed("node", "u")
    if shares:
        frontier = frontier.repartition(shares, "u")
    return frontier.join(adj, "u").selectExpr("block", "v AS node", *extra, *each("n{i} * mult AS n{i}"))


def bfs_levels(adj: DataFrame, starts: DataFrame, shares: int | None = None) -> list[DataFrame]:
    """Levels of a multi-source BFS: level d holds ``(block, node, n0..)``.

    ``n{i}`` is the number of shortest paths from the block's source ``i`` to
    the node, null unless the node is ``d`` hops away from it.  ``shares`` is given
    for an adjacency from ``dealt``.
    """
    level0 = starts.groupBy("block", "node").agg(F.bit_or(F.expr("shiftleft(1, slot)")).alias("slots"))
    levels = [stored(level0.selectExpr("block", "node", *each("if(slots & {bit} != 0, 1D, NULL) AS n{i}")))[0]]
    while True:
        found = spread(levels[-1], adj, shares, "0 AS seen")
        for last in levels[-2:]:
            found = found.unionAll(last.selectExpr("block", "node", f"{SLOTS} AS seen", *each("CAST(NULL AS double) AS n{i}")))
        sums = found.groupBy("block", "node").agg(F.bit_or("seen").alias("seen"), *map(F.expr, each("sum(n{i}) AS n{i}")))
        step = sums.selectExpr("block", "node", *each("if(seen & {bit} = 0, n{i}, NULL) AS n{i}")).where(f"{SLOTS} != 0")
        nxt, rows = stored(step)
        if rows == 0:
            return levels
        levels.append(nxt)


def union_levels(levels: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionAll(b), levels)


def bfs(edges: DataFrame, sources: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Hops, shortest-path counts and predecessors from each source to each reachable node.

    Returns ``(source, node, hops int, n_paths double, preds array<string>)``;
    the source itself has hops 0, one path and no predecessors.

    The hops of two neighbours differ by one at most, so their remainders by 3
    tell which of them precedes the other.  A node's row lists its neighbours
    once for all sources of the block, each with the sources it precedes it for.
    """
    ids, adj, starts = numbered(edges, sources, src, dst)
    with dealt(adj) as (near, shares):
        levels = bfs_levels(near, starts, shares)
    reached = union_levels([
        level.selectExpr("block", "node", *each("n{i}"), *each(f"if(n{{i}} IS NULL, NULL, {d}) AS h{{i}}"),
                         *[f"{SLOTS if r == d % 3 else 0} AS r{r}" for r in range(3)])
        for d, level in enumerate(levels)
    ]).groupBy("block", "node").agg(*map(F.expr, [
        *each("max(n{i}) AS n{i}"), *each("max(h{i}) AS h{i}"), *[f"bit_or(r{r}) AS r{r}" for r in range(3)]]))
    reached, _ = stored(reached.join(ids.withColumnRenamed("id", "node"), "node"))
    before = reached.selectExpr("block", "node AS u", "term", "r0 AS b0", "r1 AS b1", "r2 AS b2")
    preds = (
        before.join(adj.selectExpr("u", "v AS node"), "u").join(reached.select("block", "node", "r0", "r1", "r2"), ["block", "node"])
        .selectExpr("block", "node", "struct(term, (b0 & r1) | (b1 & r2) | (b2 & r0) AS slots) AS pred").where("pred.slots != 0")
        .groupBy("block", "node").agg(F.sort_array(F.collect_list("pred")).alias("preds"))
    )
    found = ", ".join(each("struct({i} AS slot, h{i} AS hops, n{i} AS n_paths)"))
    return (
        reached.join(preds, ["block", "node"], "left")
        .selectExpr("block", "term AS node", "preds", f"inline(array({found}))").where("hops IS NOT NULL")
        .join(starts.select("source", "block", "slot"), ["block", "slot"])
        .selectExpr("source", "node", "hops", "n_paths",
                    "coalesce(transform(filter(preds, p -> p.slots & shiftleft(1, slot) != 0), p -> p.term), CAST(array() AS array<string>)) AS preds")
    )


def dependencies(edges: DataFrame, sources: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Brandes dependencies ``(term, delta)``: each node's, summed over the sources other than itself."""
    ids, adj, starts = numbered(edges, sources, src, dst)
    with dealt(adj) as (near, shares):
        levels = bfs_levels(near, starts, shares)
        # What a node passes on to each node before it, for every path that reaches that one.
        passed = levels[-1].selectExpr("block", "node", *each("1 / n{i} AS n{i}"))
        out = [passed.selectExpr("node", "0D AS delta")]
        for level in levels[-2:0:-1]:
            got = spread(passed, near, shares).groupBy("block", "node").agg(*map(F.expr, each("sum(n{i}) AS g{i}")))
            passed, _ = stored(level.join(got, ["block", "node"], "left").selectExpr(
                "block", "node", " + ".join(each("coalesce(n{i} * g{i}, 0D)")) + " AS delta",
                *each("(1 + n{i} * coalesce(g{i}, 0D)) / n{i} AS n{i}")))
            out.append(passed.select("node", "delta"))
    total = union_levels(out).groupBy("node").agg(F.sum("delta").alias("delta"))
    return total.join(ids.withColumnRenamed("id", "node"), "node").select("term", "delta")


def betweenness(edges: DataFrame, vertices: DataFrame, sources: DataFrame | None = None,
                src: str = "src", dst: str = "dst", scale: float = 1.0) -> DataFrame:
    """Normalized betweenness ``(term, betweenness)`` of every vertex.

    ``bc(v) = scale * sum over sources s != v of delta_s(v) / ((n-1)(n-2))``
    with ``n`` the number of rows of ``vertices`` (column ``term``).  Without
    ``sources`` every vertex is a source, which sums over all ordered pairs.
    Vertices never on a shortest path, isolated ones included, get 0; every
    value is 0 when ``n <= 2``.
    """
    vertices, n = stored(vertices.select("term"))
    if sources is None:
        sources = vertices.select(F.col("term").alias("source"))
    if n <= 2:
        return vertices.select("term", F.lit(0.0).alias("betweenness"))
    norm = float((n - 1) * (n - 2))
    total = dependencies(edges, sources, src, dst).withColumnRenamed("delta", "bc")
    return vertices.select("term").join(total, "term", "left").select(
        "term", (F.coalesce("bc", F.lit(0.0)) * F.lit(scale) / F.lit(norm)).alias("betweenness")
    )
