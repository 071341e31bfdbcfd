"""Counts, rankings and histories over (user_id, item_id, rating, ts) rating events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.lookup import attach_names, attach_names_to_few
from skein.operators.ranking import grouped_count, top_k
from skein.runtime import ensure_checkpoint_dir


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value (NULL its own row), ascending by rating, NULL first."""
    return grouped_count(ratings, ["rating"]).orderBy(F.col("rating").asc_nulls_first())


def item_popularity(ratings: DataFrame) -> DataFrame:
    """Rating rows per item, whatever the rating."""
    return grouped_count(ratings, ["item_id"])


def items_by_popularity(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Every rated item with its title, ascending by count, ties by id. Items are counted by
    id before titles are attached, so equal titles stay separate."""
    named = attach_names(item_popularity(ratings), titles, "item_id", "title")
    return named.select("item_id", "title", "count").orderBy(F.col("count").asc(), F.col("item_id").asc())


def top_items(ratings: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rated items with 1-based rank, ties by item id ascending."""
    order = [F.col("count").desc(), F.col("item_id").asc()]
    best = top_k(item_popularity(ratings), order, k, rank="rank")
    named = attach_names_to_few(best, titles, "item_id", "title")
    return named.select("rank", "item_id", "title", "count").orderBy("rank")


def most_popular_item(ratings: DataFrame) -> DataFrame:
    """The item with the greatest count; ties go to the greatest item id."""
    return top_k(item_popularity(ratings), [F.col("count").desc(), F.col("item_id").desc()], 1)


def most_popular_title(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """The (title, count) with the greatest count, choosing after titles are attached:
    ties go to the greatest title. Items missing from the titles are left out."""
    named = item_popularity(ratings).join(titles.select("item_id", "title"), "item_id", "inner")
    return top_k(named.select("title", "count"), [F.col("count").desc(), F.col("title").desc()], 1)


def user_history(ratings: DataFrame, titles: DataFrame, user_id: int) -> DataFrame:
    """Every rating row of one user with the item's title (NULL when missing)."""
    mine = ratings.where(F.col("user_id") == F.lit(user_id)).select("item_id", "rating")
    return attach_names(mine, titles, "item_id", "title").select("item_id", "title", "rating")


def ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Each user's rating rows as one array of (item_id, rating), sorted by item then
    rating (NULL first). The array holds the whole group, so its size is the user's row
    count; jobs that only need pairs use the bounded chunks of the similarity module."""
    entry = F.struct(F.col("item_id"), F.col("rating"))
    return ratings.groupBy("user_id").agg(F.sort_array(F.collect_list(entry)).alias("ratings"))


def ratings_with_history(ratings: DataFrame) -> DataFrame:
    """Every rating row with the number and mean of the item's earlier ratings (``earlier_ratings``,
    ``earlier_mean``): those with a smaller ``ts`` that have a rating. The mean is NULL without any.

    An item's ratings are summed for each moment and the moments dealt out in order, so that a popular item spans
    several tasks. Each task adds up its own moments; what earlier tasks counted of the same item is added
    afterwards. Only the first item of a task can have begun in an earlier one, so that table has at most one row
    for each task."""
    ensure_checkpoint_dir(ratings.sparkSession)
    moments = ratings.groupBy("item_id", "ts").agg(F.count("rating").alias("_n"), F.coalesce(F.sum("rating"), F.lit(0.0)).alias("_sum"))
    placed = moments.repartitionByRange("item_id", "ts").withColumn("_part", F.spark_partition_id()).checkpoint()

    def before(*keys: str, order: str) -> list[Column]:
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.sum("_n").over(window), F.sum("_sum").over(window)]

    n, total = before("_part", "item_id", order="ts")
    local = placed.select("item_id", "ts", "_part", n.alias("_own_n"), total.alias("_own_sum"))
    n, total = before("item_id", order="_part")
    carried = placed.groupBy("item_id", "_part").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    carried = carried.select("item_id", "_part", n.alias("_past_n"), total.alias("_past_sum")).where("_past_n IS NOT NULL")
    sums = local.join(F.broadcast(carried), ["item_id", "_part"], "left")
    count = F.coalesce("_own_n", F.lit(0)) + F.coalesce("_past_n", F.lit(0))
    total = F.coalesce("_own_sum", F.lit(0.0)) + F.coalesce("_past_sum", F.lit(0.0))
    history = sums.select("item_id", "ts", count.alias("earlier_ratings"), F.try_divide(total, count).alias("earlier_mean"))
    return ratings.join(history, ["item_id", "ts"]).select("user_id", "item_id", "rating", "ts", "earlier_ratings", "earlier_mean")


def check_ratings(ratings: DataFrame, titles: DataFrame, low: float = 1, high: float = 5) -> DataFrame:
    """Every rating row with its ``outcome``: 'no_rating', 'out_of_range', 'unknown_item' (without a title), or for
    valid rows 'current' (a user's latest rating of the item, the greatest of one moment), 'repeated' (equal to
    the current row) or 'replaced'.

    The current row comes from an aggregate that tasks begin on their own rows, and joins the others afterwards, so
    no task sorts all ratings of one user and item. Rows are numbered once, in a checkpoint, to tell equal
    ones apart. User ids may be missing; such rows count as one user's."""
    ensure_checkpoint_dir(ratings.sparkSession)
    known = titles.select("item_id").distinct().withColumn("_known", F.lit(True))
    fault = (
        F.when(F.col("rating").isNull(), "no_rating")
        .when(~F.col("rating").between(low, high), "out_of_range")
        .when(F.col("_known").isNull(), "unknown_item")
    )
    columns = ("user_id", "item_id", "rating", "ts")
    checked = ratings.join(known, "item_id", "left").select(*columns, fault.alias("_fault"), F.monotonically_increasing_id().alias("_row")).checkpoint()
    valid = checked.where("_fault IS NULL")
    latest = valid.groupBy("user_id", "item_id").agg(F.max(F.struct("ts", "rating", "_row")).alias("_last"))
    latest = latest.select(F.col("user_id").alias("_user"), F.col("item_id").alias("_item"), "_last")
    met = valid.join(latest, (F.col("item_id") == F.col("_item")) & F.col("user_id").eqNullSafe(F.col("_user")))
    equal = F.col("ts").eqNullSafe(F.col("_last.ts")) & (F.col("rating") == F.col("_last.rating"))
    outcome = F.when(F.col("_row") == F.col("_last._row"), "current").when(equal, "repeated").otherwise("replaced")
    invalid = checked.where("_fault IS NOT NULL").select(*columns, F.col("_fault").alias("outcome"))
    return met.select(*columns, outcome.alias("outcome")).unionByName(invalid)
