"""Directed graphs from adjacency lines: degree, most connected vertex, breadth-first search.

Vertices are ``(id)``, edges ``(src, dst)``; repeated edges and self-loops are kept. The
search state is a table ``(id, distance, status)`` with status ``unseen``, ``frontier``
or ``done`` and a NULL distance for unreached vertices.

The search is a short driver loop of distributed joins: each hop joins only the frontier
to the edges, keeps vertices never reached before, and writes the new level to the shared
folder, which cuts the lineage. The iteration job (:func:`run_bfs_iteration`) goes on from its
last committed state after a stop; the other searches start anew, in a folder of their own.
"""

from __future__ import annotations

import contextlib
import math
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skein.operators.lookup import attach_names_to_few
from skein.operators.ranking import top_k
from skein.operators.skew import PARTS, SALT, hot_groups, replicate_rows, split_rows, with_parts
from skein.runtime import ensure_checkpoint_dir
from skein.sources.text import parse_adjacency
from skein.sources.versions import latest_version, write_version

UNSEEN, FRONTIER, DONE = "unseen", "frontier", "done"
STATE_SCHEMA = "id BIGINT, distance INT, status STRING"


def adjacency_edges(adjacency: DataFrame) -> DataFrame:
    """One (src, dst) row per neighbour entry of every adjacency row."""
    return adjacency.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))


def edges_from_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Edge list straight from raw adjacency lines."""
    return adjacency_edges(parse_adjacency(lines, value))


def vertices_from_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Distinct vertex ids that occur anywhere in the lines, as a first token or neighbour."""
    adj = parse_adjacency(lines, value)
    return adj.select(F.explode(F.array_union(F.array(F.col("id")), F.col("neighbors"))).alias("id")).distinct()


def vertex_degree(adjacency: DataFrame) -> DataFrame:
    """Neighbour entries per vertex summed over all its rows; a bare id has degree 0."""
    return adjacency.groupBy("id").agg(F.sum(F.size("neighbors")).cast("bigint").alias("degree"))


def most_connected_vertex(adjacency: DataFrame, names: DataFrame, tie: str = "id") -> DataFrame:
    """The vertex with the greatest degree and its name.

    ``tie="id"``: ties go to the greatest id, and a vertex without a name is still a
    candidate (name NULL). ``tie="name"``: only named vertices compete and ties go to the
    greatest name, then the greatest id."""
    degrees = vertex_degree(adjacency)
    if tie == "id":
        best = top_k(degrees, [F.col("degree").desc(), F.col("id").desc()], 1)
        return attach_names_to_few(best, names, "id", "name").select("id", "name", "degree")
    if tie == "name":
        named = degrees.join(names.select("id", "name").where(F.col("name").isNotNull()), "id", "inner")
        return top_k(named, [F.col("degree").desc(), F.col("name").desc(), F.col("id").desc()], 1).select(
            "id", "name", "degree"
        )
    raise ValueError(f"unknown tie rule {tie!r}; expected 'id' or 'name'")


def bfs_init(vertices: DataFrame, source: int) -> DataFrame:
    """Initial state: the source is the frontier at distance 0, all else unseen. The source
    is added even if it occurs nowhere."""
    src = vertices.sparkSession.range(1).select(F.lit(source).cast("bigint").alias("id"))
    ids = vertices.select("id").unionByName(src).distinct()
    is_src = F.col("id") == F.lit(source)
    return ids.select(
        "id",
        F.when(is_src, F.lit(0)).cast("int").alias("distance"),
        F.when(is_src, F.lit(FRONTIER)).otherwise(F.lit(UNSEEN)).alias("status"),
    )


def bfs_step(state: DataFrame, edges: DataFrame | SearchEdges) -> DataFrame:
    """One hop: neighbours of the frontier that are unseen become the frontier at
    distance + 1 and the old frontier is done. A vertex reached along several edges gets
    one row; the least distance and most advanced status win. ``edges`` is an edge list
    or the prepared layout of :func:`prepare_edges`."""
    frontier = state.where(F.col("status") == FRONTIER).select(F.col("id").alias("src"), "distance")
    joined = edges.expand(frontier) if isinstance(edges, SearchEdges) else frontier.join(edges.select("src", "dst"), "src")
    reached = (
        joined
        .groupBy(F.col("dst").alias("id"))
        .agg((F.min("distance") + 1).cast("int").alias("_next"))
    )
    merged = state.join(reached, "id", "left")
    newly = (F.col("status") == UNSEEN) & F.col("_next").isNotNull()
    return merged.select(
        "id",
        F.when(newly, F.col("_next")).otherwise(F.col("distance")).cast("int").alias("distance"),
        F.when(F.col("status") == FRONTIER, F.lit(DONE))
        .when(newly, F.lit(FRONTIER))
        .otherwise(F.col("status"))
        .alias("status"),
    )


def write_state(state: DataFrame, path: str) -> None:
    """Save a search state; refuses to overwrite an existing state."""
    state.write.mode("errorifexists").parquet(path)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(path)


# Edges per bucket of the table a search joins against.
EDGES_PER_BUCKET = 4_000_000
# A source with more out-edges than this is split across buckets.
HOT_SOURCE_EDGES = 1 << 20


class SearchEdges:
    """Edges laid out for repeated frontier joins: a table bucketed by (src, salt), where
    the out-edges of a hot source are spread over several salts, and the bounded table of
    hot sources (at most edges / ``HOT_SOURCE_EDGES`` rows)."""

    def __init__(self, table: DataFrame, hot: DataFrame | None):
        self.table = table
        self.hot = hot

    def expand(self, frontier: DataFrame) -> DataFrame:
        """Join frontier rows (``src`` plus any columns) with their out-edges. Frontier
        rows of hot sources are copied once per salt; the edge table is read in place."""
        if self.hot is None:
            return frontier.join(self.table, "src")
        spread = replicate_rows(with_parts(frontier, ["src"], self.hot)).drop(PARTS)
        return spread.join(self.table, ["src", SALT]).drop(SALT)


@contextlib.contextmanager
def prepare_edges(
    edges: DataFrame, work_dir: str, hot_source_edges: int = HOT_SOURCE_EDGES
) -> Iterator[SearchEdges]:
    """Write the different edges once as a table bucketed by (``src``, salt) under ``work_dir``.

    Every hop then joins the frontier against the buckets in place: only the frontier is
    shuffled, never the edges again, and a hub's edges are spread over many buckets
    instead of one. One file per bucket. The table is an external one registered for this
    search only; leaving the block drops the catalog entry and keeps the files."""
    spark = edges.sparkSession
    edges = edges.select("src", "dst").distinct()
    # One job: the number of edges (for the bucket count) and the largest out-degree
    # (whether any source needs splitting at all).
    per_source = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_n"))
    total, widest = per_source.agg(F.sum("_n"), F.max("_n")).first()
    total, widest = total or 0, widest or 0
    if widest <= hot_source_edges:
        # No hub: a plain layout by source, and frontier rows need no copies.
        hot, layout, keys = None, edges, ["src"]
    else:
        ensure_checkpoint_dir(spark)
        hot = hot_groups(edges, ["src"], hot_source_edges).checkpoint()
        layout, keys = split_rows(with_parts(edges, ["src"], hot), ["dst"]).drop(PARTS), ["src", SALT]
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = min(most, max(spark.sparkContext.defaultParallelism, math.ceil(total / EDGES_PER_BUCKET)))
    name = f"search_edges_{uuid.uuid4().hex}"
    (
        layout.repartition(buckets, *keys)
        .write.bucketBy(buckets, *keys)
        .sortBy(*keys)
        .option("path", f"{work_dir}/{name}")  # of this attempt alone, so a stopped search can start again
        .saveAsTable(name)
    )
    try:
        yield SearchEdges(spark.table(name), hot)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def bfs_levels(
    edges: DataFrame,
    source: int,
    max_depth: int,
    work_dir: str,
    stop_at: int | None = None,
    hot_source_edges: int = HOT_SOURCE_EDGES,
) -> list[str]:
    """Run the search level by level; returns the saved level folders, level 0 first.

    Level d holds (id) of the vertices first reached at hop d. Each hop joins the newest
    level only with the edges and removes vertices already seen with an anti-join against
    the earlier levels. Stops when a level is empty, after ``max_depth`` hops, or once
    the level holding ``stop_at`` is written."""
    spark = edges.sparkSession
    paths = [f"{work_dir}/level=0"]
    spark.range(1).select(F.lit(source).cast("bigint").alias("id")).write.mode("errorifexists").parquet(paths[0])
    if stop_at is not None and stop_at == source:
        return paths
    with prepare_edges(edges, work_dir, hot_source_edges) as bucketed:
        _expand(spark, bucketed, paths, max_depth, work_dir, stop_at)
    return paths


def _expand(
    spark: SparkSession, edges: SearchEdges, paths: list[str], max_depth: int, work_dir: str, stop_at: int | None
) -> None:
    """Append one level folder to ``paths`` per hop until a stop condition holds."""
    for depth in range(1, max_depth + 1):
        frontier = spark.read.parquet(paths[-1]).select(F.col("id").alias("src"))
        seen = spark.read.parquet(*paths)
        nxt = (
            edges.expand(frontier)
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(seen, "id", "left_anti")
        )
        path = f"{work_dir}/level={depth}"
        # Counted while they are written, without another job.
        level = Observation()
        at_target = F.count_if(F.col("id") == F.lit(stop_at)) if stop_at is not None else F.sum(F.lit(0))
        nxt.observe(level, F.count(F.lit(1)).alias("size"), at_target.alias("hits")).write.mode("errorifexists").parquet(path)
        if not level.get.get("size"):
            break
        paths.append(path)
        if level.get["hits"]:
            break


def _levels_frame(spark: SparkSession, paths: list[str]) -> DataFrame:
    frames = [spark.read.parquet(p).select("id", F.lit(d).cast("int").alias("distance")) for d, p in enumerate(paths)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bfs_distances(
    vertices: DataFrame,
    edges: DataFrame,
    source: int,
    work_dir: str,
    max_depth: int = 10,
    hot_source_edges: int = HOT_SOURCE_EDGES,
) -> DataFrame:
    """Hop count from ``source`` for every vertex (NULL beyond ``max_depth`` or unreached)."""
    spark = edges.sparkSession
    reached = _levels_frame(spark, bfs_levels(edges, source, max_depth, work_dir, None, hot_source_edges))
    return vertices.select("id").join(reached, "id", "left").select("id", "distance")


def bfs_level_sizes(edges: DataFrame, source: int, work_dir: str, max_depth: int = 10) -> DataFrame:
    """Number of vertices at each hop distance from ``source`` (distance 0 is the source)."""
    spark = edges.sparkSession
    reached = _levels_frame(spark, bfs_levels(edges, source, max_depth, work_dir))
    return reached.groupBy("distance").agg(F.count(F.lit(1)).alias("vertices"))


def degrees_of_separation(
    edges: DataFrame, source: int, target: int, work_dir: str, max_depth: int = 10
) -> DataFrame:
    """(source, target, distance, hits): the hop at which the search first reaches the
    target, and the number of edges (repeats counted) from the previous level into it.
    Source = target gives distance 0 and 0 hits; an unreached target NULL and 0."""
    spark = edges.sparkSession
    levels = _levels_frame(spark, bfs_levels(edges, source, max_depth, work_dir, stop_at=target))
    # A global aggregate: exactly one row, NULL distance when the target was not reached.
    at = levels.where(F.col("id") == F.lit(target)).agg(F.min("distance").alias("distance"))
    # Edges into the target, counted by the level of their start vertex (at most
    # max_depth + 1 rows).
    into = edges.where(F.col("dst") == F.lit(target)).select(F.col("src").alias("id"))
    by_level = into.join(levels, "id").groupBy(F.col("distance").alias("_from")).agg(F.count(F.lit(1)).alias("_hits"))
    joined = at.join(F.broadcast(by_level), F.col("_from") == F.col("distance") - 1, "left")
    return joined.select(
        F.lit(source).cast("bigint").alias("source"),
        F.lit(target).cast("bigint").alias("target"),
        F.col("distance").cast("int").alias("distance"),
        F.coalesce(F.col("_hits"), F.lit(0)).cast("bigint").alias("hits"),
    )


def shortest_path(edges: DataFrame, source: int, target: int, work_dir: str, max_depth: int = 10) -> DataFrame:
    """(step, id) of the vertices on a path with the fewest edges from ``source`` to ``target``; of
    several such paths, the one with the smaller id where they first differ. Empty when the target
    isn't reached within ``max_depth`` edges; one row when source and target are the same.

    The search's levels are walked back from the target. Each level keeps the vertices that lead on
    to it, with their smallest successor; from the source these then give the path."""
    spark = edges.sparkSession
    levels = bfs_levels(edges, source, max_depth, work_dir, stop_at=target)
    path = [source]
    if source != target:
        after = spark.read.parquet(levels[-1]).where(F.col("id") == F.lit(target))
        if after.isEmpty():
            path = []
        else:
            onward = []
            for depth in range(len(levels) - 2, -1, -1):
                into = edges.join(after.select(F.col("id").alias("dst")), "dst")
                here = spark.read.parquet(levels[depth]).select(F.col("id").alias("src"))
                folder = f"{work_dir}/onward={depth}"
                into.join(here, "src").groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("next")).write.parquet(folder)
                after = spark.read.parquet(folder)
                onward.insert(0, after)
            for step in onward:
                path.append(step.where(F.col("id") == F.lit(path[-1])).first()["next"])
    return spark.createDataFrame(list(enumerate(path)), "step int, id bigint")


def write_seed_state(vertices: DataFrame, source: int, state_dir: str) -> str:
    """Write the initial search state as run 0 where the iteration job reads it."""
    return write_version(bfs_init(vertices, source), state_dir, 0)


def latest_state(spark: SparkSession, state_dir: str) -> tuple[int, str] | None:
    """(run, folder) of the newest committed search state, or None."""
    return latest_version(spark, state_dir)


def run_bfs_iteration(edges: DataFrame | SearchEdges, state_dir: str) -> str:
    """One resumable hop: read the newest committed state and commit the next run's
    state. A run stopped before its commit is simply redone from the same state."""
    spark = edges.table.sparkSession if isinstance(edges, SearchEdges) else edges.sparkSession
    latest = latest_state(spark, state_dir)
    if latest is None:
        raise FileNotFoundError(f"no committed search state under {state_dir}; write the seed state first")
    run, path = latest
    return write_version(bfs_step(read_state(spark, path), edges), state_dir, run + 1)
