"""Train/test splits of rating events and of labelled points.

Rating splits follow a total order of the rows, (ts, user_id, item_id, rating with NULL
first); rows equal in all four are interchangeable, so results do not depend on which of
them comes first. Positions are computed without a single-partition window: per-user
positions use the hot-group aware ranking, global positions the range-partitioned
ordinal of :mod:`skein.operators.ranking`. A cap on test rows is a border value, found by counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.operators.ranking import add_ordinal, rank_within_groups
from skein.operators.skew import HOT_GROUP_ROWS
from skein.runtime import ensure_checkpoint_dir

BINS = 4096
RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def rating_order() -> list[Column]:
    """The global order of rating rows."""
    return [F.col("ts").asc(), F.col("user_id").asc(), F.col("item_id").asc(), F.col("rating").asc_nulls_first()]


def user_order() -> list[Column]:
    """The global order restricted to one user."""
    return [F.col("ts").asc(), F.col("item_id").asc(), F.col("rating").asc_nulls_first()]


def nth_smallest(df: DataFrame, column: str, n: int) -> tuple[int, int]:
    """Value of the ``n``-th smallest row in a whole-number ``column``, and the number of rows below that value.

    Rows are counted in ``BINS`` equal ranges, then within the range that holds the n-th, and so on. Nothing
    is sorted, and six passes are enough for any 64-bit numbers."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    below = 0
    while low < high:
        width = (high - low) // BINS + 1
        place = F.expr(f"({column} - {low}L) div {width}L")
        for found, rows in sorted(df.where(F.col(column).between(low, high)).groupBy(place).count().collect()):  # BINS rows
            if below + rows >= n:
                break
            below += rows
        low, high = low + found * width, min(high, low + (found + 1) * width - 1)
    return low, below


def _capped(candidates: DataFrame, max_test: int, name: str, order: list[str]) -> DataFrame:
    """'test' for the first ``max_test`` candidates by the columns ``order``, NULL first (all when max_test <= 0), 'train'
    for the rest. ``order`` must tell any two rows apart; its first column holds whole numbers.

    The last row that is 'test' marks the border. It is looked for among the rows that share its first column."""
    if max_test <= 0 or candidates.count() <= max_test:
        return candidates.withColumn(name, F.lit("test"))
    columns = candidates.columns
    candidates = candidates.withColumn("_first", F.coalesce(order[0], F.lit(-1 << 61)))
    value, below = nth_smallest(candidates, "_first", max_test)
    rest = F.struct(F.lit(0).alias("_"), *order[1:])
    tied = candidates.where(F.col("_first") == value).select(rest.alias("_rest")).orderBy("_rest").limit(max_test - below)
    last = tied.agg(F.max("_rest")).first()[0]
    border = F.struct(F.lit(0).alias("_"), *[F.lit(last[c]).cast(candidates.schema[c].dataType).alias(c) for c in order[1:]])
    within = (F.col("_first") < value) | ((F.col("_first") == value) & (rest <= border))
    return candidates.select(*columns, F.when(within, "test").otherwise("train").alias(name))


def holdout_per_user(
    ratings: DataFrame,
    start: int = 1,
    stop: int = 10,
    max_test: int = 100_000,
    max_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Each user's rows at 1-based positions ``start..stop`` are candidates; the first
    ``max_test`` candidates in the global order are 'test', all other rows 'train'."""
    ensure_checkpoint_dir(ratings.sparkSession)
    rows = ratings.select(*RATING_COLUMNS)
    # Fixed once: the candidate count, the cap and both outputs read these positions
    # instead of ranking again.
    positioned = rank_within_groups(rows, ["user_id"], user_order(), stop, "_p", max_group_rows).checkpoint()
    is_candidate = F.col("_p").between(start, stop)
    candidates = _capped(positioned.where(is_candidate), max_test, "split", ["ts", "user_id", "item_id", "rating", "_p"])
    others = positioned.where(~is_candidate | F.col("_p").isNull()).withColumn("split", F.lit("train"))
    return candidates.unionByName(others).select(*RATING_COLUMNS, "split")


def _fold(k: int) -> Column:
    """Fold of the row at position ``_o`` of ``_n``."""
    return (F.floor(F.col("_o") * F.lit(k) / F.col("_n")) + 1).cast("int")


def kfold_split(ratings: DataFrame, k: int = 5) -> DataFrame:
    """fold = floor(o * k / n) + 1 for the 0-based position o among n rows: k contiguous
    blocks whose sizes differ by at most one."""
    numbered = add_ordinal(ratings.select(*RATING_COLUMNS), rating_order(), "_o", total="_n")
    return numbered.select(*RATING_COLUMNS, _fold(k).alias("fold"))


def fold_sets(folds: DataFrame, k: int = 5, prefix: str = "u") -> DataFrame:
    """(split_set, role, ...) with every row once per fold: 'test' in its own fold, 'base'
    in the others."""
    sets = F.array(
        *[
            F.struct(
                F.lit(f"{prefix}{i}").alias("split_set"),
                F.when(F.col("fold") == i, "test").otherwise("base").alias("role"),
            )
            for i in range(1, k + 1)
        ]
    )
    return folds.select(F.inline(sets), *RATING_COLUMNS)


def rating_split_sets(
    ratings: DataFrame,
    max_test: int = 100_000,
    k: int = 5,
    max_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """All seven split sets in one pass: 'ua' (per-user positions 1-10), 'ub' (11-20),
    each capped at ``max_test`` test rows, and folds 'u1'..'u<k>'. Every row appears once
    per set with role 'test' or 'base', so there are (k + 2) * n rows."""
    rows = ratings.select(*RATING_COLUMNS)
    ensure_checkpoint_dir(ratings.sparkSession)
    positioned = rank_within_groups(rows, ["user_id"], user_order(), 20, "_p", max_group_rows).checkpoint()
    numbered = add_ordinal(positioned, rating_order(), "_o", total="_n").withColumn("fold", _fold(k))
    in_a = F.col("_p").between(1, 10)
    in_b = F.col("_p").between(11, 20)
    a = _capped(numbered.where(in_a), max_test, "_ra", ["_o"]).withColumn("_rb", F.lit("train"))
    b = _capped(numbered.where(in_b), max_test, "_rb", ["_o"]).withColumn("_ra", F.lit("train"))
    rest = numbered.where(F.col("_p").isNull() | ~(in_a | in_b)).withColumn("_ra", F.lit("train")).withColumn("_rb", F.lit("train"))
    labelled = a.unionByName(b).unionByName(rest)

    def role(c: str) -> Column:
        return F.when(F.col(c) == "test", "test").otherwise("base")

    sets = F.array(
        F.struct(F.lit("ua").alias("split_set"), role("_ra").alias("role")),
        F.struct(F.lit("ub").alias("split_set"), role("_rb").alias("role")),
        *[
            F.struct(F.lit(f"u{i}").alias("split_set"), F.when(F.col("fold") == i, "test").otherwise("base").alias("role"))
            for i in range(1, k + 1)
        ],
    )
    return labelled.select(F.inline(sets), *RATING_COLUMNS)


def write_split_sets(sets: DataFrame, path: str) -> None:
    """Save every (split_set, role) as its own tab-separated folder
    ``split_set=<s>/role=<r>``, each sorted by user_id, then item_id, across its part
    files. One job writes them all; no output is funnelled through one task."""
    (
        sets.orderBy("split_set", "role", "user_id", "item_id")
        .write.mode("errorifexists")
        .partitionBy("split_set", "role")
        .option("sep", "\t")
        .csv(path)
    )


def random_split(
    df: DataFrame, key: str, weights: tuple[float, ...] = (0.5, 0.5), seed: int = 42, names: tuple[str, ...] = ("train", "test")
) -> DataFrame:
    """Pseudo-random split by a seeded hash of ``key``: the same seed and row always land in
    the same part, however the data is partitioned."""
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)).cast("double") / float(1 << 30)
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = (F.when(u < F.lit(acc), F.lit(name)) if expr is None else expr.when(u < F.lit(acc), F.lit(name)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn("split", expr)
