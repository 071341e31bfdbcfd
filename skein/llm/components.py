"""Connected components of a table of links, by alternating star contraction.

Each round hangs every vertex on the smallest one it knows, so long chains halve. Rounds are cut
by checkpoints, and no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.runtime import ensure_checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node of
    ``links`` (columns ``a`` and ``b``, undirected, repeats allowed). Nodes in no link are not
    listed; nor are the smallest nodes of their components."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while state != (state := _state(edges)) and state[0]:
        # Larger neighbours move to the smallest neighbour.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).select(F.col("a").alias("_a"), F.least("_a", "_m").alias("_m"))
        edges = both.join(least, F.col("a") == F.col("_a")).where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
        # Then each node and its smaller neighbours move to the smallest of those.
        least = edges.groupBy("a").agg(F.min("b").alias("_m")).select(F.col("a").alias("_a"), "_m")
        moved = edges.join(least, F.col("a") == F.col("_a")).where("b <> _m").select(F.col("b").alias("a"), F.col("_m").alias("b"))
        edges = moved.union(least).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
