"""Item-similarity jobs over ``ratings`` and ``titles``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import similarity as ops
from skein.runtime import ensure_checkpoint_dir, run_folder, table
from skein.sources.sinks import write_keyed_json, write_text
from skein.sources.text import read_keyed_json

# Pair rows of one user, one orientation, NULL ratings dropped, repeats multiplying.
_PAIRS = """
WITH r AS (SELECT user_id, item_id, rating FROM ratings WHERE rating IS NOT NULL)
SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b, a.rating AS rating_a, b.rating AS rating_b
FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id
"""
CO_RATED_PAIRS_SQL = _PAIRS
CO_RATED_PAIRS_SYMMETRIC_SQL = f"""
WITH p AS ({_PAIRS})
SELECT user_id, item_a, item_b, rating_a, rating_b FROM p
UNION ALL
SELECT user_id, item_b, item_a, rating_b, rating_a FROM p
"""
ITEM_SIMILARITY_SQL = f"""
WITH p AS ({_PAIRS})
SELECT item_a, item_b,
       coalesce(sum(rating_a * rating_b) / nullif(sqrt(sum(rating_a * rating_a)) * sqrt(sum(rating_b * rating_b)), 0), 0.0) AS score,
       count(*) AS n
FROM p GROUP BY item_a, item_b
"""
_STRONG_BOTH_WAYS = f"""
WITH s AS ({ITEM_SIMILARITY_SQL}), d AS (
  SELECT item_a AS item_id, item_b AS similar_item_id, score, n FROM s WHERE score > {{min_score}} AND n > {{min_n}}
  UNION ALL
  SELECT item_b, item_a, score, n FROM s WHERE score > {{min_score}} AND n > {{min_n}}
)
"""
TOP_SIMILAR_ITEMS_SQL = (
    _STRONG_BOTH_WAYS.format(min_score=0.97, min_n=50)
    + """
SELECT CAST(row_number() OVER (ORDER BY d.score DESC, d.n DESC, d.similar_item_id) AS INTEGER) AS rank,
       d.similar_item_id AS item_id, t.title, d.score, d.n
FROM d LEFT JOIN titles t ON t.item_id = d.similar_item_id
WHERE d.item_id = 1
ORDER BY rank LIMIT 10
"""
)
SIMILAR_ITEMS_WITH_SAVED_SCORES_SQL = TOP_SIMILAR_ITEMS_SQL.replace("0.97 AND n > 50", "0.97 AND n > 1000")
SIMILARITY_REPORT_SQL = (
    _STRONG_BOTH_WAYS.format(min_score=0.95, min_n=10)
    + """
SELECT d.item_id, d.similar_item_id, a.title, b.title AS similar_title, d.score, d.n
FROM d LEFT JOIN titles a ON a.item_id = d.item_id LEFT JOIN titles b ON b.item_id = d.similar_item_id
ORDER BY a.title NULLS FIRST, d.score
"""
)
SIMILARITY_REPORT_DESCENDING_SQL = (
    _STRONG_BOTH_WAYS.format(min_score=0.95, min_n=10)
    + """
SELECT d.item_id, d.similar_item_id, a.title,
       CAST(row_number() OVER (PARTITION BY a.title ORDER BY round(d.score, 10) DESC, d.n DESC, d.item_id, d.similar_item_id) AS INTEGER) AS position,
       b.title AS similar_title, d.score, d.n
FROM d LEFT JOIN titles a ON a.item_id = d.item_id LEFT JOIN titles b ON b.item_id = d.similar_item_id
ORDER BY a.title NULLS FIRST, position
"""
)
PAIR_SIMILARITY_METRICS_SQL = f"""
WITH p AS ({_PAIRS}), m AS (
  SELECT item_a, item_b, count(DISTINCT user_id) AS users,
         CASE WHEN min(rating_a) < max(rating_a) AND min(rating_b) < max(rating_b) THEN round(corr(rating_a, rating_b), 9) END AS pearson
  FROM p GROUP BY item_a, item_b
), c AS (SELECT item_id, count(DISTINCT user_id) AS users FROM ratings WHERE rating IS NOT NULL GROUP BY item_id)
SELECT m.item_a, m.item_b, m.users, m.pearson, m.users / (a.users + b.users - m.users) AS jaccard,
       m.users / a.users AS b_given_a, m.users / b.users AS a_given_b
FROM m JOIN c a ON a.item_id = m.item_a JOIN c b ON b.item_id = m.item_b
"""
SIMILAR_ITEMS_ALL_SQL = (
    _STRONG_BOTH_WAYS.format(min_score=0.95, min_n=10)
    + """
SELECT item_id, CAST(rank AS INTEGER) AS rank, similar_item_id, score, n FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, n DESC, similar_item_id) AS rank FROM d
) WHERE rank <= 10
"""
)
ITEM_BASED_RECOMMENDATIONS_SQL = (
    _STRONG_BOTH_WAYS.format(min_score=0.95, min_n=10)
    + """, liked AS (SELECT user_id, item_id FROM ratings GROUP BY user_id, item_id HAVING avg(rating) >= 4), c AS (
  SELECT l.user_id, d.similar_item_id AS item_id, round(sum(d.score), 6) AS strength, count(*) AS support
  FROM liked l JOIN d USING (item_id) GROUP BY l.user_id, d.similar_item_id
), k AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY strength DESC, item_id) AS rank
  FROM c ANTI JOIN ratings USING (user_id, item_id)
)
SELECT k.user_id, CAST(k.rank AS INTEGER) AS rank, k.item_id, t.title, k.strength, k.support
FROM k LEFT JOIN titles t ON t.item_id = k.item_id WHERE k.rank <= 10
"""
)
INCREMENTAL_ITEM_SIMILARITY_SQL = """
WITH r AS (SELECT user_id, item_id, rating, ts >= 1538352000 AS late FROM ratings WHERE rating IS NOT NULL)
SELECT a.item_id AS item_a, b.item_id AS item_b,
       coalesce(sum(a.rating * b.rating) / nullif(sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating)), 0), 0.0) AS score,
       count(*) AS n, count(*) FILTER (a.late OR b.late) AS n_added
FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY ALL
"""

REPORT_FIELDS = [("similar_title", "string"), ("score", "double"), ("n", "bigint")]


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "ratings")


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "titles")


def co_rated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.co_rated_pairs(_ratings(spark, tables_dir))


def co_rated_pairs_symmetric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.co_rated_pairs_symmetric(_ratings(spark, tables_dir))


def item_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.item_similarity(_ratings(spark, tables_dir))


def top_similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_similar_items(_ratings(spark, tables_dir), _titles(spark, tables_dir), item_id=1, min_score=0.97, min_n=50)


def run_similar_items_with_saved_scores(
    spark: SparkSession,
    ratings: DataFrame,
    titles: DataFrame,
    out_dir: str,
    item_id: int = 1,
    min_score: float = 0.97,
    min_n: int = 1000,
    k: int = 10,
) -> DataFrame:
    """Score every co-rated pair, save all scores as gzipped text in ``out_dir``, and list the items most
    similar to ``item_id``. One item's list needs only its own co-raters, which is less to read
    than all saved scores."""
    write_text(ops.item_similarity(ratings), out_dir, compression="gzip")
    return ops.top_similar_items(ratings, titles, item_id, min_score, min_n, k)


def similar_items_with_saved_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_similar_items_with_saved_scores(
        spark, _ratings(spark, tables_dir), _titles(spark, tables_dir), run_folder(spark, "item_similarity")
    )


def run_similarity_report(
    spark: SparkSession, ratings: DataFrame, titles: DataFrame, out_dir: str, min_score: float = 0.95, min_n: int = 10
) -> DataFrame:
    """Compute the named report and save it as ``JSON title<TAB>[similar_title, score, n]``
    lines in ``out_dir``."""
    ensure_checkpoint_dir(spark)
    # Strong pairs are few; fixing them once keeps the pair computation from running
    # again for the returned rows.
    report = ops.similarity_report(ratings, titles, min_score, min_n).checkpoint()
    write_keyed_json(report, "title", ["similar_title", "score", "n"], out_dir)
    return report


def similarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_similarity_report(spark, _ratings(spark, tables_dir), _titles(spark, tables_dir), run_folder(spark, "similarity_report"))


def read_similarity_report(spark: SparkSession, path: str) -> DataFrame:
    """(title, similar_title, score, n) from a saved report folder."""
    return read_keyed_json(spark, path, ("title", "string"), REPORT_FIELDS)


def search_saved_report(
    spark: SparkSession, report_dir: str, titles: DataFrame, item_id: int = 1, min_n: int = 500
) -> DataFrame:
    """Reliable neighbours of one item's title from a saved report, without recomputing."""
    title = titles.where(F.col("item_id") == F.lit(item_id)).select("title")
    return ops.similar_by_title(read_similarity_report(spark, report_dir), title, min_n)


def run_similarity_report_descending(
    spark: SparkSession, ratings: DataFrame, titles: DataFrame, out_dir: str, min_score: float = 0.95, min_n: int = 10
) -> DataFrame:
    """The named report with each title's most similar items first, saved in ``out_dir`` in the same
    form and in this order."""
    ensure_checkpoint_dir(spark)
    report = ops.most_similar_first(ops.similarity_report(ratings, titles, min_score, min_n).checkpoint())
    write_keyed_json(report, "title", ["similar_title", "score", "n"], out_dir)
    return report


def similarity_report_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = run_folder(spark, "similarity_report")
    return run_similarity_report_descending(spark, _ratings(spark, tables_dir), _titles(spark, tables_dir), out_dir)


def pair_similarity_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.pair_metrics(_ratings(spark, tables_dir))


def similar_items_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.similar_items_all(_ratings(spark, tables_dir))


def incremental_item_similarity(spark: SparkSession, tables_dir: str, since: int = 1538352000) -> DataFrame:
    """Similarities saved from the ratings before ``since`` (Unix seconds), then brought up to date with the rest."""
    ratings, state = _ratings(spark, tables_dir), run_folder(spark, "similarity_state")
    for load in (ratings.where(F.col("ts") < since), ratings.where(F.col("ts") >= since)):
        ops.extend_similarity(load, state)
    return ops.saved_similarity(spark, state)


def item_based_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unrated items for every user, similar to those the user liked."""
    return ops.recommend_similar(_ratings(spark, tables_dir), _titles(spark, tables_dir))
