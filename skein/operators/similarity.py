"""Item-to-item similarity over co-raters.

Pipeline: per-user item lists -> co-rated item pairs -> per-pair sums -> scores.

Repeated rows and re-ratings are folded into one entry per user and item before any pair is made:
all row pairs of two entries add up to products of the entries' own sums. Lists are cut into chunks
of about ``chunk_rows`` entries, so a user with a very large history never becomes one huge row or
one task. A split user's entries are keyed to blocks (lower chunk, upper chunk): a diagonal block
yields the pairs within one chunk, an off-diagonal block the pairs across two chunks, so every pair
is made in exactly one block and the blocks spread over many tasks.

Scores: ``sum(x*y) / (sqrt(sum(x*x)) * sqrt(sum(y*y)))`` over the users who rated both
items, 0 when the denominator is 0. Repeated rows and re-ratings multiply pairs; an item
never pairs with itself. Only one orientation (item_a < item_b) is aggregated; mirrored
rows are derived afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.best_sums import best_sums
from skein.operators.lookup import attach_names, attach_names_to_few
from skein.operators.ranking import add_ordinal, rank_within_groups, top_k
from skein.runtime import ensure_checkpoint_dir, run_folder
from skein.operators.skew import HOT_GROUP_ROWS, PARTS, SALT, hot_groups, salted_join, split_rows
from skein.sources.versions import latest_version, write_version_tables

CHUNK_ROWS = 4096
# Pairs that one task makes or sums up, and entries that one task looks up raters for.
PAIRS_PER_TASK = 1 << 21
ENTRIES_PER_TASK = 1 << 19
PAIR_COLUMNS = ["user_id", "item_a", "item_b", "rating_a", "rating_b"]
PAIR_SUMS = ("xy", "xx", "yy", "n")
ENTRY_SUMS = ("rows", "total", "squares")
BLOCK_LIST = "array<struct<lo:int,hi:int,side:string>>"


def rated(ratings: DataFrame) -> DataFrame:
    """Rating rows that carry a rating."""
    return ratings.where(F.col("rating").isNotNull())


def user_item_sums(ratings: DataFrame) -> DataFrame:
    """One row per user and item: number, sum and sum of squares of the user's ratings of it, and
    the least and greatest."""
    r = F.col("rating")
    return rated(ratings).groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(r).alias("total"),
        F.sum(r * r).alias("squares"),
        F.min(r).alias("low"),
        F.max(r).alias("high"),
    )


def user_blocks(entries: DataFrame, chunk_rows: int = CHUNK_ROWS, tasks: int | None = None) -> DataFrame:
    """Per-user lists in bounded blocks: (user_id, lo, hi, a, b), from ``entries`` (``user_id``,
    ``item_id`` and what else an entry carries), which must be distinct.

    A user with at most ``chunk_rows`` entries is one block (0, 0) whose list ``a`` holds all of
    them. A larger user's entries are hashed into chunks; block (c, c) holds chunk c in ``a``, and
    block (lo, hi) with lo < hi holds chunk lo in ``a`` and chunk hi in ``b``. The table of larger
    users is joined without a hint: Spark broadcasts it only while its measured size allows.

    Lists are far smaller than the pairs they make, so their size is no guide to how many of them one task can
    take. With ``tasks``, they are dealt to so many."""
    fields = [c for c in entries.columns if c != "user_id"]
    large = hot_groups(entries, ["user_id"], chunk_rows)
    chunked = split_rows(entries.join(large, "user_id", "left"), fields)
    c, parts = F.col(SALT), F.col(PARTS)
    # The blocks an entry belongs to: its own diagonal block, as the lower side of every
    # block with a later chunk and as the upper side of every block with an earlier one.
    diagonal = F.array(F.struct(c.alias("lo"), c.alias("hi"), F.lit("a").alias("side")))
    as_lower = F.transform(
        F.sequence(c + 1, parts - 1), lambda h: F.struct(c.alias("lo"), h.alias("hi"), F.lit("a").alias("side"))
    )
    as_upper = F.transform(
        F.sequence(F.lit(0), c - 1), lambda lo: F.struct(lo.alias("lo"), c.alias("hi"), F.lit("b").alias("side"))
    )
    blocks = F.when(parts.isNull() | (parts == 1), diagonal).otherwise(
        F.concat(
            diagonal,
            F.when(c < parts - 1, as_lower).otherwise(F.array().cast(BLOCK_LIST)),
            F.when(c > 0, as_upper).otherwise(F.array().cast(BLOCK_LIST)),
        )
    )
    keyed = chunked.select("user_id", F.struct(*fields).alias("_e"), F.inline(blocks))
    if tasks:
        keyed = keyed.repartition(tasks, "user_id", "lo", "hi")
    return keyed.groupBy("user_id", "lo", "hi").agg(
        F.collect_list(F.when(F.col("side") == "a", F.col("_e"))).alias("a"),
        F.collect_list(F.when(F.col("side") == "b", F.col("_e"))).alias("b"),
    )


def entry_pairs(blocks: DataFrame) -> DataFrame:
    """(user_id, x, y): every pair of a user's entries for different items, x that of the smaller
    item id. Each entry of ``a`` meets the entries after it in a diagonal block, and every entry of
    ``b`` in an off-diagonal one."""
    i = F.col("_i")
    partners = F.when(
        F.col("lo") == F.col("hi"), F.slice("a", i + 2, F.size("a") - i - 1)
    ).otherwise(F.col("b"))
    ordered = F.col("_x.item_id") < F.col("_y.item_id")
    return (
        blocks.select("user_id", "lo", "hi", "a", "b", F.posexplode("a").alias("_i", "_x"))
        .select("user_id", "_x", F.explode(partners).alias("_y"))
        .where(F.col("_x.item_id") != F.col("_y.item_id"))
        .select(
            "user_id",
            F.when(ordered, F.col("_x")).otherwise(F.col("_y")).alias("x"),
            F.when(ordered, F.col("_y")).otherwise(F.col("_x")).alias("y"),
        )
    )


def co_rated_pairs(ratings: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per pair of rated rows of the same user with item_a < item_b."""
    entries = rated(ratings).groupBy("user_id", "item_id", "rating").agg(F.count(F.lit(1)).alias("rows"))
    pairs = entry_pairs(user_blocks(entries, chunk_rows))
    # Equal rows went through as one entry; here each comes back.
    for side in ("x", "y"):
        pairs = pairs.select("user_id", "x", "y", F.explode(F.sequence(F.lit(1), F.col(f"{side}.rows")))).drop("col")
    return pairs.select(
        "user_id",
        F.col("x.item_id").alias("item_a"),
        F.col("y.item_id").alias("item_b"),
        F.col("x.rating").alias("rating_a"),
        F.col("y.rating").alias("rating_b"),
    )


def mirror_pairs(pairs: DataFrame) -> DataFrame:
    """Each pair row plus its mirror (items and ratings swapped), in one pass."""
    both = F.array(
        F.struct(*[F.col(c).alias(c) for c in PAIR_COLUMNS]),
        F.struct(
            F.col("user_id").alias("user_id"),
            F.col("item_b").alias("item_a"),
            F.col("item_a").alias("item_b"),
            F.col("rating_b").alias("rating_a"),
            F.col("rating_a").alias("rating_b"),
        ),
    )
    return pairs.select(F.inline(both))


def co_rated_pairs_symmetric(ratings: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Co-rated pairs in both orders."""
    return mirror_pairs(co_rated_pairs(ratings, chunk_rows))


def _cosine() -> Column:
    """Cosine score from the sums ``xy``, ``xx`` and ``yy``."""
    return F.coalesce(F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy")), F.lit(0.0))


def _pair_sums() -> list[Column]:
    """Sums over the row pairs of entries x and y, from the entries' own sums."""
    return [
        F.sum(F.col("x_total") * F.col("y_total")).alias("xy"),
        F.sum(F.col("x_squares") * F.col("y_rows")).alias("xx"),
        F.sum(F.col("y_squares") * F.col("x_rows")).alias("yy"),
        F.sum(F.col("x_rows") * F.col("y_rows")).alias("n"),
    ]


def with_raters(entries: DataFrame) -> DataFrame:
    """``entries`` saved, each with ``raters``, the number of users who rated its item."""
    spark = entries.sparkSession
    folder = run_folder(spark, "rating_sums")
    entries.write.parquet(folder)
    saved = spark.read.schema(entries.schema).parquet(folder)
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(saved.count() / ENTRIES_PER_TASK))
    placed = saved.repartition(parts, "item_id")
    raters = placed.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters"))
    return placed.join(raters, "item_id").select("user_id", "raters", *[c for c in entries.columns if c != "user_id"])


def pair_tasks(spark: SparkSession, pairs: float | None) -> int:
    """Number of tasks for so many pairs."""
    return max(spark.sparkContext.defaultParallelism, math.ceil((pairs or 0) / PAIRS_PER_TASK))


def summed_pairs(entries: DataFrame, sums: list[Column], chunk_rows: int = CHUNK_ROWS, raters: bool = False) -> DataFrame:
    """(item_x, item_y, ...): ``sums`` over the users who rated both items of a pair, from their entries, whose
    columns begin with ``x_`` and ``y_``. ``entries`` come from :func:`with_raters`; ``raters`` tells whether ``sums`` read
    that column. Either item may have the smaller id.

    Every pair belongs to the item with fewer raters. A user's entry for it travels to that item's task once, with
    the user's entries for more rated items as packed columns, and becomes pairs only there. So
    pairs are never shuffled, and no item owns more of them than there are entries. The number of tasks on both
    sides follows the number of pairs, so none holds more of them as the ratings grow."""
    known = [c for c in ("squares", "low", "high") if c in entries.columns]
    entries = entries.withColumns({c: F.when(F.col("rows") > 1, F.col(c)) for c in known})
    sizes = entries.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    tasks = pair_tasks(entries.sparkSession, sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0])
    fields = [c for c in entries.columns if c != "user_id"]
    within, a, b = F.col("lo") == F.col("hi"), F.sort_array("a"), F.col("b")
    sides = F.when(within, F.array(F.struct(a.alias("own"), a.alias("others")))).otherwise(
        F.array(F.struct(F.col("a").alias("own"), b.alias("others")), F.struct(b.alias("own"), F.col("a").alias("others")))
    )
    owned = user_blocks(entries, chunk_rows, tasks).select(within.alias("_within"), F.inline(sides)).select("_within", "others", F.posexplode("own").alias("_i", "x"))
    place = F.struct("x.raters", "x.item_id")
    more_rated = F.when(F.col("_within"), F.slice("others", F.col("_i") + 2, F.size("others"))).otherwise(
        F.filter("others", lambda y: F.struct(y["raters"], y["item_id"]) > place)
    )
    # What a single rating's value tells need not travel.
    single = {"squares": lambda total: total * total, "low": lambda total: total, "high": lambda total: total}
    travel = [c for c in fields if raters or c != "raters"]
    mine, theirs = [f"x_{c}" for c in travel], [f"y_{c}" for c in travel]
    packed = owned.select(*[F.col(f"x.{c}").alias(f"x_{c}") for c in travel], more_rated.alias("_y")).where(F.size("_y") > 0)
    packed = packed.select(*mine, *[F.col(f"_y.{c}").alias(f"y_{c}") for c in travel]).repartition(tasks, "x_item_id")
    pairs = packed.select(*mine, F.inline(F.arrays_zip(*theirs)))
    pairs = pairs.withColumns({f"{side}_{c}": F.coalesce(f"{side}_{c}", value(F.col(f"{side}_total"))) for c, value in single.items() if c in fields for side in "xy"})
    return pairs.groupBy("x_item_id", "y_item_id").agg(*sums).withColumnsRenamed({"x_item_id": "item_x", "y_item_id": "item_y"})


def item_similarity(ratings: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """(item_a, item_b, score, n) for every co-rated pair with item_a < item_b."""
    entries = with_raters(user_item_sums(ratings).drop("low", "high"))
    sums = summed_pairs(entries, _pair_sums(), chunk_rows)
    return sums.select(F.least("item_x", "item_y").alias("item_a"), F.greatest("item_x", "item_y").alias("item_b"), _cosine().alias("score"), "n")


def pair_metrics(ratings: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """For every co-rated pair with item_a < item_b: ``users`` who rated both, ``pearson``, the
    correlation of their ratings (repeated rows and re-ratings multiplying; NULL when the ratings of
    either item are all equal), and from distinct users ``jaccard``, ``b_given_a``, ``a_given_b``."""
    sums = summed_pairs(
        with_raters(user_item_sums(ratings)),
        [
            *_pair_sums(),
            F.count(F.lit(1)).alias("users"),
            F.sum(F.col("x_total") * F.col("y_rows")).alias("_x"),
            F.sum(F.col("y_total") * F.col("x_rows")).alias("_y"),
            F.max(F.col("x_raters")).alias("raters_x"),
            F.max(F.col("y_raters")).alias("raters_y"),
            ((F.min(F.col("x_low")) < F.max(F.col("x_high"))) & (F.min(F.col("y_low")) < F.max(F.col("y_high")))).alias("_varies"),
        ],
        chunk_rows,
        raters=True,
    )
    n, users, first = F.col("n"), F.col("users"), F.col("item_x") < F.col("item_y")
    spread = F.sqrt(n * F.col("xx") - F.col("_x") * F.col("_x")) * F.sqrt(n * F.col("yy") - F.col("_y") * F.col("_y"))
    pearson = F.try_divide(n * F.col("xy") - F.col("_x") * F.col("_y"), spread)
    in_a = F.when(first, F.col("raters_x")).otherwise(F.col("raters_y"))
    in_b = F.when(first, F.col("raters_y")).otherwise(F.col("raters_x"))
    return sums.select(
        F.least("item_x", "item_y").alias("item_a"),
        F.greatest("item_x", "item_y").alias("item_b"),
        "users",
        F.when(F.col("_varies"), F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson)), 9)).alias("pearson"),
        (users / (in_a + in_b - users)).alias("jaccard"),
        (users / in_a).alias("b_given_a"),
        (users / in_b).alias("a_given_b"),
    )


def strong_pairs(sims: DataFrame, min_score: float, min_n: int) -> DataFrame:
    """Pairs strictly above both thresholds (tested on unrounded scores)."""
    return sims.where((F.col("score") > F.lit(min_score)) & (F.col("n") > F.lit(min_n)))


def neighbours_of(
    ratings: DataFrame, item_id: int, max_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """(item_id, score, n) of every item co-rated with ``item_id``, computed only from the
    users who rated that item: their other items join the anchor on user, hot users
    split across tasks, and are summed per partner item."""
    raters = rated(ratings).where(F.col("item_id") == F.lit(item_id)).select("user_id").distinct()
    theirs = user_item_sums(ratings.join(raters, "user_id", "left_semi"))
    anchor = theirs.where(F.col("item_id") == F.lit(item_id)).select("user_id", *[F.col(c).alias(f"x_{c}") for c in ENTRY_SUMS])
    others = theirs.where(F.col("item_id") != F.lit(item_id)).select("user_id", "item_id", *[F.col(c).alias(f"y_{c}") for c in ENTRY_SUMS])
    pairs = salted_join(others, anchor, ["user_id"], ["item_id"], max_rows)
    return pairs.groupBy("item_id").agg(*_pair_sums()).select("item_id", _cosine().alias("score"), "n")


def top_similar_items(
    ratings: DataFrame,
    titles: DataFrame,
    item_id: int,
    min_score: float = 0.97,
    min_n: int = 50,
    k: int = 10,
    sims: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` items most similar to ``item_id`` above both thresholds, with titles:
    ranked by score, then n, descending, then item id ascending.

    With ``sims`` (a saved all-pairs table) the pairs containing the item are read from
    it; otherwise only the item's co-raters are scored."""
    if sims is None:
        partners = neighbours_of(ratings, item_id)
    else:
        partners = sims.where((F.col("item_a") == item_id) | (F.col("item_b") == item_id)).select(
            F.when(F.col("item_a") == item_id, F.col("item_b")).otherwise(F.col("item_a")).alias("item_id"),
            "score",
            "n",
        )
    order = [F.col("score").desc(), F.col("n").desc(), F.col("item_id").asc()]
    best = top_k(strong_pairs(partners, min_score, min_n), order, k, rank="rank")
    named = attach_names_to_few(best, titles, "item_id", "title")
    return named.select("rank", "item_id", "title", "score", "n").orderBy("rank")


def both_directions(pairs: DataFrame) -> DataFrame:
    """(item_id, similar_item_id, score, n) once per direction of each scored pair."""
    both = F.array(
        F.struct(F.col("item_a").alias("item_id"), F.col("item_b").alias("similar_item_id")),
        F.struct(F.col("item_b").alias("item_id"), F.col("item_a").alias("similar_item_id")),
    )
    return pairs.select(F.inline(both), "score", "n")


def similar_items_all(
    ratings: DataFrame,
    min_score: float = 0.95,
    min_n: int = 10,
    k: int = 10,
    chunk_rows: int = CHUNK_ROWS,
    max_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Top ``k`` partners of every item among pairs above both thresholds.

    The thresholded pairs are fixed by a checkpoint first: the ranking reads them in
    several branches, and the pair computation must not run once per branch."""
    ensure_checkpoint_dir(ratings.sparkSession)
    strong = both_directions(strong_pairs(item_similarity(ratings, chunk_rows), min_score, min_n)).checkpoint()
    order = [F.col("score").desc(), F.col("n").desc(), F.col("similar_item_id").asc()]
    ranked = rank_within_groups(strong, ["item_id"], order, k, name="rank", max_group_rows=max_group_rows)
    return ranked.where(F.col("rank").isNotNull()).select("item_id", "rank", "similar_item_id", "score", "n")


def recommend_similar(
    ratings: DataFrame,
    titles: DataFrame,
    min_score: float = 0.95,
    min_n: int = 10,
    liked_from: float = 4,
    k: int = 10,
    max_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """For every user the ``k`` unrated items most similar to those the user liked (a mean rating of ``liked_from``
    or more): user_id, rank, item_id, title, ``strength`` (sum of the similarities, to six decimals) and
    ``support`` (number of liked items similar to it). Ties go to the smaller item id.

    Candidates are added up where a user's likes meet the similar items, and only the best leave that task."""
    ensure_checkpoint_dir(ratings.sparkSession)
    near = both_directions(strong_pairs(item_similarity(ratings), min_score, min_n)).select("item_id", "similar_item_id", "score").checkpoint()
    liked = F.coalesce(F.avg("rating") >= liked_from, F.lit(False)).alias("liked")
    tastes = ratings.groupBy("user_id", "item_id").agg(liked).checkpoint()
    best = best_sums(tastes, near, k, max_group_rows).checkpoint()
    return attach_names(best, titles, "item_id", "title").select("user_id", "rank", "item_id", "title", "strength", "support")


def similarity_report(
    ratings: DataFrame,
    titles: DataFrame,
    min_score: float = 0.95,
    min_n: int = 10,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Named rows for every strong pair in both directions, ascending by title, then score.

    Stages: per-user chunked lists, pair sums, the threshold, then titles on both sides
    (titles are attached last, to the few strong pairs only)."""
    rows = both_directions(strong_pairs(item_similarity(ratings, chunk_rows), min_score, min_n))
    named = attach_names(rows, titles, "item_id", "title")
    named = attach_names(
        named, titles.withColumnRenamed("item_id", "similar_item_id"), "similar_item_id", "title", "similar_title"
    )
    return named.select("item_id", "similar_item_id", "title", "similar_title", "score", "n").orderBy(
        F.col("title").asc_nulls_first(),
        F.col("score").asc(),
        F.col("item_id").asc(),
        F.col("similar_item_id").asc(),
    )


def most_similar_first(report: DataFrame) -> DataFrame:
    """Rows of :func:`similarity_report` by title with the most similar first, and ``position``, the
    1-based place among the rows of the same title (missing titles are one group). Scores that agree
    to ten decimals tie; then the larger ``n`` and the smaller ids come first.

    Positions come from one global numbering, so a title with very many rows is never sorted in
    one task. ``report`` is read several times and should be a saved or checkpointed result."""
    order = [
        F.col("title").asc_nulls_first(),
        F.round("score", 10).desc(),
        F.col("n").desc(),
        F.col("item_id").asc(),
        F.col("similar_item_id").asc(),
    ]
    placed = add_ordinal(report, order, "_place")
    first = placed.groupBy(F.col("title").alias("_title")).agg(F.min("_place").alias("_first"))
    return (
        placed.join(first, F.col("title").eqNullSafe(F.col("_title")))
        .withColumn("position", (F.col("_place") - F.col("_first") + 1).cast("int"))
        .orderBy("_place")
        .select("item_id", "similar_item_id", "title", "position", "similar_title", "score", "n")
    )


def similar_by_title(report: DataFrame, title: DataFrame, min_n: int = 500) -> DataFrame:
    """Lines of a saved report whose title equals the one-row ``title`` frame and whose
    n exceeds ``min_n``, ascending by score, then similar title."""
    kept = report.join(F.broadcast(title.select("title").distinct()), "title").where(F.col("n") > F.lit(min_n))
    return kept.select("score", "similar_title", "n").orderBy(
        F.col("score").asc(), F.col("similar_title").asc_nulls_first(), F.col("n").asc()
    )




def pairs_with_new_rows(entries: DataFrame, max_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """(item_a, item_b, xy, xx, yy, n): sums over the pairs of rows of which at least one is new.

    ``entries`` has one row for each ``user_id`` and ``item_id`` with the sums ``ENTRY_SUMS`` of the rows
    ``known`` before and of ``every`` row. For items a < b of one user, the new rows of a pair with all rows of b, and
    the new rows of b with the known ones of a. So only entries with new rows look for partners, and two known
    rows never meet."""
    own = F.struct(*[(F.col(f"every.{c}") - F.col(f"known.{c}")).alias(c) for c in ENTRY_SUMS])
    added = entries.where("every.rows > known.rows").select("user_id", F.col("item_id").alias("_item"), own.alias("own"))
    touched = entries.join(added.select("user_id").distinct(), "user_id", "left_semi")
    counts = entries.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("n"), F.count_if(F.col("every.rows") > F.col("known.rows")).alias("_new"))
    tasks = pair_tasks(entries.sparkSession, counts.agg(F.sum(F.col("n") * F.col("_new"))).first()[0])
    met = salted_join(touched, added, ["user_id"], ["item_id"], max_rows, tasks).where(F.col("item_id") != F.col("_item"))
    first = F.col("_item") < F.col("item_id")
    met = met.select("_item", "item_id", first.alias("_first"), "own", F.when(first, F.col("every")).otherwise(F.col("known")).alias("other")).where("other.rows > 0")
    own, other = F.col("own"), F.col("other")
    squares, counted = own["squares"] * other["rows"], own["rows"] * other["squares"]
    return met.groupBy(F.least("_item", "item_id").alias("item_a"), F.greatest("_item", "item_id").alias("item_b")).agg(
        F.sum(own["total"] * other["total"]).alias("xy"),
        F.sum(F.when(F.col("_first"), squares).otherwise(counted)).alias("xx"),
        F.sum(F.when(F.col("_first"), counted).otherwise(squares)).alias("yy"),
        F.sum(own["rows"] * other["rows"]).alias("n"),
    )


def first_pairs(entries: DataFrame) -> DataFrame:
    """The same for ``entries`` (``user_id``, ``item_id`` and ``ENTRY_SUMS``) of which all rows are new."""
    sums, first = summed_pairs(with_raters(entries), _pair_sums()), F.col("item_x") < F.col("item_y")
    return sums.select(
        F.least("item_x", "item_y").alias("item_a"),
        F.greatest("item_x", "item_y").alias("item_b"),
        "xy",
        F.when(first, F.col("xx")).otherwise(F.col("yy")).alias("xx"),
        F.when(first, F.col("yy")).otherwise(F.col("xx")).alias("yy"),
        "n",
    )


def extend_similarity(ratings: DataFrame, state_dir: str, max_rows: int = HOT_GROUP_ROWS) -> None:
    """Add a load of new ``ratings`` to the item similarities saved under ``state_dir``, which may be empty.

    The state holds the sums of each pair of items, and for each user and item the sums of the ratings. It is
    committed as a whole, so a load that was stopped can be repeated. :func:`saved_similarity` reads the scores."""
    spark = ratings.sparkSession
    ensure_checkpoint_dir(spark)
    state = latest_version(spark, state_dir)
    new = user_item_sums(ratings).select("user_id", "item_id", *ENTRY_SUMS, F.lit(0).alias("_old"))
    if state:
        new = new.unionByName(spark.read.parquet(f"{state[1]}/entries").withColumn("_old", F.lit(1)))
    sums = {name: F.struct(*[F.sum(F.col(c) * factor).alias(c) for c in ENTRY_SUMS]) for name, factor in (("known", F.col("_old")), ("every", F.lit(1)))}
    entries = new.groupBy("user_id", "item_id").agg(*[column.alias(name) for name, column in sums.items()]).checkpoint()
    every = entries.select("user_id", "item_id", "every.*")
    if state:
        saved = spark.read.parquet(f"{state[1]}/pairs").withColumn("n_added", F.lit(0))
        added = pairs_with_new_rows(entries, max_rows).withColumn("n_added", F.col("n"))
        # An item has no more pairs than there are items, so they may share a task.
        placed = saved.unionByName(added).repartition(pair_tasks(spark, saved.count()), "item_a")
        pairs = placed.groupBy("item_a", "item_b").agg(*[F.sum(c).alias(c) for c in (*PAIR_SUMS, "n_added")])
    else:
        pairs = first_pairs(every).withColumn("n_added", F.col("n"))
    # In order, neighbouring rows are alike and take less space, here and when the next load moves them.
    write_version_tables({"entries": every, "pairs": pairs.sortWithinPartitions("item_a", "item_b")}, state_dir, state[0] + 1 if state else 0, compression="zstd")


def saved_similarity(spark: SparkSession, state_dir: str) -> DataFrame:
    """(item_a, item_b, score, n, n_added) from the newest state of :func:`extend_similarity`: the same scores as
    :func:`item_similarity` over all loads. ``n_added`` counts the row pairs that the last load brought."""
    pairs = spark.read.parquet(f"{latest_version(spark, state_dir)[1]}/pairs")
    return pairs.select("item_a", "item_b", _cosine().alias("score"), "n", F.col("n_added").cast("bigint").alias("n_added"))
