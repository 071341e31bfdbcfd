"""The best sums over a user's liked items, found without a row for every user and candidate.

Users and candidates are dealt into parts. A task gets the tastes of one part of the users and the similarities to one
part of the candidates, adds up each user's candidates in an array and returns the best of them only.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.skew import HOT_GROUP_ROWS

BEST_SCHEMA = "user_id bigint, item_id bigint, strength double, support bigint"


def _best_in_part(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def best(tastes: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        near, tastes = near.sort_values("item_id"), tastes.sort_values("user_id")
        items, starts = np.unique(near["item_id"].to_numpy(), return_index=True)
        ends = np.append(starts[1:], len(near))
        candidates, column = np.unique(near["similar_item_id"].to_numpy(), return_inverse=True)
        # The real part adds up similarities, the imaginary part counts them.
        values = near["score"].to_numpy() + 1j
        users, firsts = np.unique(tastes["user_id"].to_numpy(), return_index=True)
        rated, liked = tastes["item_id"].to_numpy(), tastes["liked"].to_numpy(dtype=bool)
        found = []
        for user, first, last in zip(users, firsts, np.append(firsts[1:], len(tastes))):
            own = rated[first:last]
            fond = own[liked[first:last]]
            sums = np.zeros(len(candidates), dtype=complex)
            for place in np.flatnonzero(np.isin(items, fond, assume_unique=True)):
                at = slice(starts[place], ends[place])
                sums[column[at]] += values[at]
            sums[np.isin(candidates, own, assume_unique=True)] = 0
            some = np.flatnonzero(sums.imag)
            strength = np.floor(sums.real[some] * 1e6 + 0.5) / 1e6
            if len(some) > k:
                top = strength >= np.partition(strength, len(some) - k)[len(some) - k]
                some, strength = some[top], strength[top]
            order = np.lexsort((some, -strength))[:k]
            some = some[order]
            found.append((np.full(len(some), user), candidates[some], strength[order], sums.imag[some].astype(np.int64)))
        columns = [np.concatenate(parts) for parts in zip(*found)] if found else [[]] * 4
        return pd.DataFrame(dict(zip(("user_id", "item_id", "strength", "support"), columns)))

    return best


def best_sums(tastes: DataFrame, near: DataFrame, k: int, max_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """user_id, item_id, ``strength``, ``support`` and ``rank`` of each user's ``k`` strongest unrated items.

    ``tastes`` (``user_id``, ``item_id``, ``liked``) has one row for each user and item rated, ``near`` (``item_id``,
    ``similar_item_id``, ``score``) one for each item and similar item. Both are read twice and should be saved.
    Parts have about ``max_rows`` rows of either."""
    at_once = tastes.sparkSession.sparkContext.defaultParallelism
    user_parts = max(at_once, math.ceil(tastes.count() / max_rows))
    item_parts = max(1, math.ceil(near.count() / max_rows))

    def part(column: str, parts: int):
        return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")

    def every(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    dealt = tastes.withColumn("_users", part("user_id", user_parts)).withColumn("_items", every(item_parts))
    dealt = dealt.where(F.col("liked") | (F.col("_items") == part("item_id", item_parts)))
    spread = near.withColumn("_items", part("similar_item_id", item_parts)).withColumn("_users", every(user_parts))
    keys = ["_users", "_items"]
    best = dealt.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInPandas(_best_in_part(k), BEST_SCHEMA)
    # At most k rows of a user for each part of the items.
    first = Window.partitionBy("user_id").orderBy(F.col("strength").desc(), F.col("item_id").asc())
    return best.withColumn("rank", F.row_number().over(first).cast("int")).where(F.col("rank") <= k)
