"""The structure of a graph as a whole: importance, triangles, cores and strong components.

``edges`` are (``src``, ``dst``) rows as they come, with repeats and self-loops; ``vertices`` (``id``) lists all
vertices, also those without edges. The operators work in steps of joins and grouped sums. Each step is written to
the shared folder ``work_dir`` and counted as it is written, so a lost executor costs one step at most. Edges
that many steps need lie in buckets by source, where a hub's are spread over several.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from skein.operators.graph import prepare_edges
from skein.operators.skew import HOT_GROUP_ROWS, salted_join

DAMPING = 0.85
# While more than one vertex in so many changes in a step, all are worked out anew.
MANY_CHANGED = 10
# Up to so many rows are sent to every task, so that the edges they meet need no sorting.
FEW_ROWS = 100_000


def _written(df: DataFrame, work_dir: str, **facts: Column) -> tuple[DataFrame, dict]:
    """``df`` read back from a folder of its own, and aggregates of it."""
    seen, path = Observation(), f"{work_dir}/{uuid.uuid4().hex}"
    df.observe(seen, F.count(F.lit(1)).alias("rows"), *[column.alias(name) for name, column in facts.items()]).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), seen.get


def _few(df: DataFrame, rows: int) -> DataFrame:
    """``df``, known to have so many ``rows``, for a join with edges."""
    return F.broadcast(df) if rows <= FEW_ROWS else df


def _settle(state: DataFrame, step: Callable[[DataFrame], DataFrame], work_dir: str) -> DataFrame:
    """Repeat ``step`` until none of its rows is ``fresh``, that is, changed by it."""
    changed = True
    while changed:
        state, facts = _written(step(state), work_dir, changed=F.count_if("fresh"))
        changed = facts.get("changed")
    return state


def distinct_links(edges: DataFrame) -> DataFrame:
    """(a, b) with a < b for every two different vertices with an edge either way."""
    return edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.inline(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))))


def vertex_rank(vertices: DataFrame, edges: DataFrame, work_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """(id, rank): the share of time that a walk spends at each vertex if it follows an edge with probability
    ``DAMPING`` and else goes to any vertex, as it does where no edge leaves. A repeated edge counts once.

    It ends when no rank changes by more than ``tolerance`` of itself in a step. What the vertices without edges
    give away is summed while a step is written, and goes to all vertices in the next. Ranks are merged where
    they lie: to broadcast them would take them through the driver in every step."""
    edges = edges.select("src", "dst").distinct()
    leaving = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("leaving"))
    state, facts = _written(vertices.select("id").distinct().join(leaving, "id", "left"), work_dir, stuck=F.count_if(F.col("leaving").isNull()))
    n = max(facts.get("rows", 0), 1)
    state, stuck, change = state.withColumn("rank", F.lit(1.0 / n)), facts.get("stuck", 0) / n, 1.0
    with prepare_edges(edges, work_dir) as bucketed:
        while change > tolerance:
            given = state.where("leaving > 0").select(F.col("id").alias("src"), (F.col("rank") / F.col("leaving")).alias("share"))
            received = bucketed.expand(given.hint("merge")).groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("received"))
            rank = F.lit((1 - DAMPING + DAMPING * stuck) / n) + F.coalesce("received", F.lit(0.0)) * DAMPING
            moved = state.join(received.hint("merge"), "id", "left").select("id", "leaving", rank.alias("rank"), F.col("rank").alias("before"))
            state, facts = _written(
                moved, work_dir, stuck=F.sum(F.when(F.col("leaving").isNull(), F.col("rank"))), change=F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))
            )
            stuck, change = facts.get("stuck") or 0.0, facts.get("change") or 0.0
    return state.select("id", "rank")


def triangle_counts(vertices: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """(id, links, triangles): the number of different vertices linked to each vertex, and of pairs of them that
    are linked to one another.

    Each link is directed to the end that has more links. Then no vertex of a graph with n links has more than
    the root of 2 n outgoing ones, not even a hub, and each triangle is found once, at its least linked corner."""
    links, _ = _written(distinct_links(edges), work_dir)
    degrees, _ = _written(_both_ways(links).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("links")), work_dir)
    ends = links.join(degrees.toDF("a", "_a"), "a").join(degrees.toDF("b", "_b"), "b")
    up = F.struct("_a", "a") < F.struct("_b", "b")
    directed, _ = _written(ends.select(F.when(up, F.col("a")).otherwise(F.col("b")).alias("low"), F.when(up, F.col("b")).otherwise(F.col("a")).alias("high")), work_dir)
    open_pairs = directed.select("low", F.col("high").alias("a")).join(directed.select("low", F.col("high").alias("b")), "low").where("a < b")
    corners = open_pairs.join(links, ["a", "b"]).select(F.explode(F.array("low", "a", "b")).alias("id"))
    found = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    zero = F.lit(0).cast("bigint")
    counted = vertices.select("id").distinct().join(degrees, "id", "left").join(found, "id", "left")
    return counted.select("id", F.coalesce("links", zero).alias("links"), F.coalesce("triangles", zero).alias("triangles"))


def _agreed(counted: DataFrame) -> DataFrame:
    """(id, _core, _support) from the numbers ``_n`` of each vertex's neighbours by their ``value``: the greatest k
    that at least k of them reach, and how many reach it."""
    same = Window.partitionBy("id")
    reached = counted.withColumn("_reach", F.least("value", F.sum("_n").over(same.orderBy(F.col("value").desc()))))
    known = reached.withColumn("_core", F.max("_reach").over(same))
    return known.groupBy("id").agg(F.max("_core").cast("int").alias("_core"), F.sum(F.when(F.col("value") >= F.col("_core"), F.col("_n"))).alias("_support"))


def vertex_cores(vertices: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """(id, core): the greatest k for which the vertex belongs to a set whose members all have k links or more
    within it.

    Every vertex starts with its number of links. In each step it takes the greatest k that at least k of its
    neighbours still reach, until nothing changes; that is its core number. Neighbours are counted by value, so a
    hub's are summed before they meet.

    After a few steps hardly any vertex changes, but one change leads to the next for many steps. From then on
    each vertex keeps its ``support``, the number of neighbours that reach its own value. Only vertices that fell
    tell their neighbours, and only those left with too little support count theirs again."""
    links, _ = _written(distinct_links(edges), work_dir)
    both = _both_ways(links)
    state, facts = _written(both.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).cast("int").alias("core")), work_dir)
    every = changed = facts.get("rows", 0)
    fell = F.col("core") < F.col("before")
    with prepare_edges(both, work_dir) as bucketed:
        while changed * MANY_CHANGED > every:
            values = bucketed.expand(state.select(F.col("id").alias("src"), F.col("core").alias("value")))
            agreed = _agreed(values.groupBy(F.col("dst").alias("id"), "value").agg(F.count(F.lit(1)).alias("_n")))
            moved = state.join(agreed, "id").select("id", F.col("core").alias("before"), F.col("_core").alias("core"), F.col("_support").alias("support"))
            state, facts = _written(moved, work_dir, changed=F.count_if(fell))
            changed = facts.get("changed", 0)
        while changed:
            told = bucketed.expand(_few(state.where(fell).select(F.col("id").alias("src"), F.col("before").alias("_from"), F.col("core").alias("_to")), changed))
            told = told.groupBy(F.col("dst").alias("id"), "_from", "_to").agg(F.count(F.lit(1)).alias("_n"))
            missed = told.join(state, "id").where("_from >= core AND _to < core").groupBy("id").agg(F.sum("_n").alias("_lost"))
            weak = state.join(missed, "id").select("id", "core", (F.col("support") - F.col("_lost")).alias("left"))
            weak, facts = _written(weak, work_dir, weak=F.count_if(F.col("left") < F.col("core")))
            if not facts.get("weak"):
                break
            asked = _few(weak.where("left < core").select(F.col("id").alias("src"), F.col("core").alias("_own")), facts["weak"])
            met = bucketed.expand(asked).join(state.select(F.col("id").alias("dst"), F.col("core").alias("_theirs")), "dst")
            values = met.groupBy(F.col("src").alias("id"), F.least("_own", "_theirs").alias("value")).agg(F.count(F.lit(1)).alias("_n"))
            moved = state.join(weak.select("id", "left"), "id", "left").join(_agreed(values), "id", "left")
            moved = moved.select("id", F.col("core").alias("before"), F.coalesce("_core", "core").alias("core"), F.coalesce("_support", "left", "support").alias("support"))
            state, facts = _written(moved, work_dir, changed=F.count_if(fell))
            changed = facts.get("changed", 0)
    return vertices.select("id").distinct().join(state.select("id", "core"), "id", "left").select("id", F.coalesce("core", F.lit(0)).alias("core"))


def _without_loose_ends(vertices: DataFrame, edges: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """``vertices`` and ``edges`` without the vertices that no edge enters or none leaves, again and again."""
    left = None
    while left != (left := edges.count()) and left:
        inside = edges.select(F.col("src").alias("id")).distinct().join(edges.select(F.col("dst").alias("id")).distinct(), "id", "left_semi")
        inside, _ = _written(inside, work_dir)
        kept = edges.join(inside.toDF("src"), "src", "left_semi").join(inside.toDF("dst"), "dst", "left_semi")
        edges, _ = _written(kept.select("src", "dst"), work_dir)
        vertices = inside
    return (vertices if left else vertices.limit(0)), edges


def strong_components(vertices: DataFrame, edges: DataFrame, work_dir: str, max_group_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """(id, component, size): vertices that reach one another along edges share a component, named after its
    smallest id.

    Each round drops loose ends, which are alone, and colours every vertex with the smallest id that reaches it.
    The vertices of a colour that reach back to the vertex it is named after are that vertex's component. Edges
    between colours join no component, so the next round works on what is left inside the colours."""
    every = vertices.select("id").distinct()
    edges, _ = _written(edges.where("src <> dst").select("src", "dst").distinct(), work_dir)
    found = []
    while True:
        inside, edges = _without_loose_ends(every, edges, work_dir)
        if edges.isEmpty():
            break
        with prepare_edges(edges, work_dir) as forward:

            def colour(state: DataFrame) -> DataFrame:
                sent = forward.expand(state.where("fresh").select(F.col("id").alias("src"), "colour"))
                least = sent.groupBy(F.col("dst").alias("id")).agg(F.min("colour").alias("_colour"))
                smaller = F.coalesce(F.col("_colour") < F.col("colour"), F.lit(False))
                return state.join(least, "id", "left").select("id", F.when(smaller, F.col("_colour")).otherwise(F.col("colour")).alias("colour"), smaller.alias("fresh"))

            colours = _settle(inside.select("id", F.col("id").alias("colour"), F.lit(True).alias("fresh")), colour, work_dir).drop("fresh")
        same = edges.join(colours.toDF("src", "_from"), "src").join(colours.toDF("dst", "_to"), "dst").where("_from = _to")
        edges, _ = _written(same.select("src", "dst"), work_dir)
        with prepare_edges(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")), work_dir) as backward:

            def reach(state: DataFrame) -> DataFrame:
                met = backward.expand(state.where("fresh").select(F.col("id").alias("src"))).select(F.col("dst").alias("id")).distinct()
                met = state.join(met.withColumn("_met", F.lit(True)), "id", "left")
                fresh = ~F.col("reached") & F.coalesce("_met", F.lit(False))
                return met.select("id", "colour", (F.col("reached") | fresh).alias("reached"), fresh.alias("fresh"))

            root = F.col("id") == F.col("colour")
            state = _settle(colours.select("id", "colour", root.alias("reached"), root.alias("fresh")), reach, work_dir)
        found.append(state.where("reached").select("id", F.col("colour").alias("component")))
        rest = state.where("NOT reached").select("id")
        edges, _ = _written(edges.join(rest.toDF("src"), "src", "left_semi").join(rest.toDF("dst"), "dst", "left_semi").select("src", "dst"), work_dir)
    named = every.withColumn("component", F.lit(None).cast("bigint"))
    for part in found:
        named = named.unionByName(part)
    named, _ = _written(named.groupBy("id").agg(F.coalesce(F.max("component"), F.col("id")).alias("component")), work_dir)
    sizes = named.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return salted_join(named, sizes, ["component"], ["id"], max_group_rows).select("id", "component", "size")
