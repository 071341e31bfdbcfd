"""Graph jobs over raw adjacency lines (``graph_lines``) and vertex names
(``vertex_names``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import graph as ops
from skein.operators import structure
from skein.runtime import run_folder, table
from skein.sources.text import parse_adjacency, parse_vertex_names

SOURCE, TARGET, MAX_DEPTH, RUNS = 1, 14, 10, 3

_TOKENS = r"""
tok AS (
  SELECT regexp_extract_all(value, '[^ \t\n\x0B\f\r]+') AS t FROM graph_lines
), adj AS (
  SELECT CAST(t[1] AS BIGINT) AS id, t[2:] AS nb FROM tok WHERE len(t) > 0
), edges AS (
  SELECT id AS src, CAST(unnest(nb) AS BIGINT) AS dst FROM adj
), vertices AS (
  SELECT id FROM adj UNION SELECT dst FROM edges
)"""
_BFS = (
    _TOKENS
    + """, bfs(id, d) AS (
  SELECT CAST({source} AS BIGINT), 0
  UNION
  SELECT e.dst, b.d + 1 FROM bfs b JOIN edges e ON e.src = b.id WHERE b.d < {depth}
), dist AS (SELECT id, min(d) AS d FROM bfs GROUP BY id)"""
)
_NAMES = """
names AS (
  SELECT CAST(regexp_extract(value, '^([^ \\t\\n\\x0B\\f\\r]*)', 1) AS BIGINT) AS id,
         CASE WHEN len(string_split(value, '"')) >= 3 THEN string_split(value, '"')[2] END AS name
  FROM vertex_names
)"""

ADJACENCY_EDGES_SQL = f"WITH RECURSIVE {_TOKENS} SELECT src, dst FROM edges"
VERTEX_DEGREE_SQL = f"WITH {_TOKENS} SELECT id, CAST(sum(len(nb)) AS BIGINT) AS degree FROM adj GROUP BY id"
PARSE_VERTEX_NAMES_SQL = f"WITH {_NAMES} SELECT id, name FROM names"
LOOKUP_VERTEX_NAME_SQL = f"WITH {_NAMES} SELECT id, name FROM names WHERE id = 1"
MOST_CONNECTED_VERTEX_SQL = f"""
WITH {_TOKENS}, {_NAMES}, deg AS (SELECT id, CAST(sum(len(nb)) AS BIGINT) AS degree FROM adj GROUP BY id),
best AS (SELECT * FROM deg ORDER BY degree DESC, id DESC LIMIT 1)
SELECT best.id, names.name, best.degree FROM best LEFT JOIN names ON names.id = best.id
"""
MOST_CONNECTED_VERTEX_BY_NAME_SQL = f"""
WITH {_TOKENS}, {_NAMES}, deg AS (SELECT id, CAST(sum(len(nb)) AS BIGINT) AS degree FROM adj GROUP BY id)
SELECT deg.id, names.name, deg.degree FROM deg JOIN names ON names.id = deg.id
WHERE names.name IS NOT NULL
ORDER BY deg.degree DESC, names.name DESC, deg.id DESC LIMIT 1
"""
BFS_SEED_STATE_SQL = f"""
WITH {_TOKENS}
SELECT id, CASE WHEN id = {SOURCE} THEN 0 END::INTEGER AS distance,
       CASE WHEN id = {SOURCE} THEN 'frontier' ELSE 'unseen' END AS status
FROM (SELECT id FROM vertices UNION SELECT CAST({SOURCE} AS BIGINT))
"""
BFS_ITERATION_SQL = f"""
WITH RECURSIVE {_BFS.format(source=SOURCE, depth=RUNS)}
SELECT v.id, CAST(dist.d AS INTEGER) AS distance,
       CASE WHEN dist.d < {RUNS} THEN 'done' WHEN dist.d = {RUNS} THEN 'frontier' ELSE 'unseen' END AS status
FROM (SELECT id FROM vertices UNION SELECT CAST({SOURCE} AS BIGINT)) v LEFT JOIN dist ON dist.id = v.id
"""
BFS_DISTANCES_SQL = f"""
WITH RECURSIVE {_BFS.format(source=SOURCE, depth=MAX_DEPTH)}
SELECT v.id, CAST(dist.d AS INTEGER) AS distance
FROM vertices v LEFT JOIN dist ON dist.id = v.id
"""
BFS_LEVEL_SIZES_SQL = f"""
WITH RECURSIVE {_BFS.format(source=SOURCE, depth=MAX_DEPTH)}
SELECT CAST(d AS INTEGER) AS distance, count(*) AS vertices FROM dist GROUP BY d
"""
DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE {_BFS.format(source=SOURCE, depth=MAX_DEPTH)},
t AS (SELECT min(d) AS d FROM dist WHERE id = {TARGET})
SELECT CAST({SOURCE} AS BIGINT) AS source, CAST({TARGET} AS BIGINT) AS target, CAST(t.d AS INTEGER) AS distance,
       CAST((SELECT count(*) FROM edges e JOIN dist s ON s.id = e.src
             WHERE e.dst = {TARGET} AND s.d = t.d - 1) AS BIGINT) AS hits
FROM t
"""

SEPARATION_PATH_SQL = f"""
WITH RECURSIVE {_BFS.format(source=SOURCE, depth=MAX_DEPTH)}, {_NAMES.replace("END AS name", "END AS name, line_id")},
path(ids, d) AS (
  SELECT [CAST({SOURCE} AS BIGINT)], 0
  UNION
  SELECT list_append(p.ids, e.dst), p.d + 1 FROM path p JOIN edges e ON e.src = p.ids[-1] JOIN dist n ON n.id = e.dst AND n.d = p.d + 1
  WHERE p.d < (SELECT d FROM dist WHERE id = {TARGET})
), best AS (SELECT min(ids) AS ids FROM path WHERE ids[-1] = {TARGET}),
steps AS (SELECT unnest(ids) AS id, generate_subscripts(ids, 1) - 1 AS step FROM best)
SELECT CAST(step AS INTEGER) AS step, id, (SELECT arg_min_null(name, line_id) FROM names WHERE names.id = steps.id) AS name
FROM steps ORDER BY step
"""
GRAPH_TRIANGLES_SQL = f"""
WITH {_TOKENS}, l AS (SELECT DISTINCT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
t AS (SELECT x.a AS id, count(*) AS n FROM l x JOIN l y ON y.a = x.a AND x.b < y.b JOIN l z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT v.id, (SELECT count(*) FROM l WHERE l.a = v.id) AS links, coalesce(t.n, 0) AS triangles FROM vertices v LEFT JOIN t ON t.id = v.id
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "graph_lines")


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_vertex_names(table(spark, tables_dir, "vertex_names"))


def adjacency_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.edges_from_lines(_lines(spark, tables_dir))


def vertex_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.vertex_degree(parse_adjacency(_lines(spark, tables_dir)))


def parse_vertex_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _names(spark, tables_dir)


def lookup_vertex_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _names(spark, tables_dir).where(F.col("id") == F.lit(SOURCE))


def most_connected_vertex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.most_connected_vertex(parse_adjacency(_lines(spark, tables_dir)), _names(spark, tables_dir), tie="id")


def most_connected_vertex_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.most_connected_vertex(parse_adjacency(_lines(spark, tables_dir)), _names(spark, tables_dir), tie="name")


def run_bfs_seed(spark: SparkSession, lines: DataFrame, state_dir: str, source: int = SOURCE) -> DataFrame:
    """Write the seed state where the iteration job reads it; return it."""
    path = ops.write_seed_state(ops.vertices_from_lines(lines), source, state_dir)
    return ops.read_state(spark, path)


def bfs_seed_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_bfs_seed(spark, _lines(spark, tables_dir), run_folder(spark, "bfs_state"))


def run_bfs_iterations(spark: SparkSession, lines: DataFrame, state_dir: str, runs: int = RUNS) -> DataFrame:
    """Run the iteration job until ``runs`` runs have committed their state, each reading the
    state of the one before, and return the newest state. Runs committed before a stop count,
    so starting again gives the same state. The edges are written once, bucketed, and shared
    by the runs."""
    path, latest = None, ops.latest_state(spark, state_dir)
    runs -= latest[0] if latest else 0
    with ops.prepare_edges(ops.edges_from_lines(lines), f"{state_dir}/edges") as edges:
        for _ in range(runs):
            path = ops.run_bfs_iteration(edges, state_dir)
    latest = ops.latest_state(spark, state_dir)
    return ops.read_state(spark, latest[1] if path is None else path)


def bfs_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    state_dir = run_folder(spark, "bfs_state")
    run_bfs_seed(spark, lines, state_dir)
    return run_bfs_iterations(spark, lines, state_dir, RUNS)


def bfs_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    return ops.bfs_distances(
        ops.vertices_from_lines(lines), ops.edges_from_lines(lines), SOURCE, run_folder(spark, "bfs"), MAX_DEPTH
    )


def bfs_level_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.bfs_level_sizes(ops.edges_from_lines(_lines(spark, tables_dir)), SOURCE, run_folder(spark, "bfs"), MAX_DEPTH)


def degrees_of_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.degrees_of_separation(
        ops.edges_from_lines(_lines(spark, tables_dir)), SOURCE, TARGET, run_folder(spark, "bfs"), MAX_DEPTH
    )


def separation_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named vertices that link the source with the target by the fewest hops. Of several name
    lines for one vertex the first counts."""
    edges = ops.edges_from_lines(_lines(spark, tables_dir))
    path = ops.shortest_path(edges, SOURCE, TARGET, run_folder(spark, "bfs"), MAX_DEPTH)
    lines = parse_vertex_names(table(spark, tables_dir, "vertex_names"), keep=("line_id",))
    on_path = lines.join(F.broadcast(path.select("id")), "id", "left_semi")  # at most MAX_DEPTH + 1 vertices
    names = on_path.groupBy("id").agg(F.min_by("name", "line_id").alias("name"))
    return path.join(names, "id", "left").select("step", "id", "name").orderBy("step")


def _whole_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = _lines(spark, tables_dir)
    return ops.vertices_from_lines(lines), ops.edges_from_lines(lines)


def vertex_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every vertex by that of the vertices with edges to it."""
    return structure.vertex_rank(*_whole_graph(spark, tables_dir), run_folder(spark, "vertex_rank"))


def graph_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every vertex and triangles through it."""
    return structure.triangle_counts(*_whole_graph(spark, tables_dir), run_folder(spark, "triangles"))


def strong_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vertices that reach one another along edges."""
    return structure.strong_components(*_whole_graph(spark, tables_dir), run_folder(spark, "components"))


def vertex_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep every vertex lies in the dense core of the graph."""
    return structure.vertex_cores(*_whole_graph(spark, tables_dir), run_folder(spark, "cores"))
