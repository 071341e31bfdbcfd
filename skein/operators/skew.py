"""Helpers that keep one hot key from landing in a single task.

A key (a user, an item, a station) may own a large share of all rows. The helpers here
find such groups with a cheap pre-aggregation and split them into ``parts`` sub-groups of
at most ``max_rows`` rows each. Only the ``MOST_SPLIT`` largest groups are split, which bounds the table
of hot groups that every task receives; the next largest holds less than one in ``MOST_SPLIT`` of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups with more rows than this are split; each part holds about this many rows.
HOT_GROUP_ROWS = 1 << 20

MOST_SPLIT = 100_000

PARTS = "_parts"
SALT = "_salt"


def hot_groups(df: DataFrame, keys: Sequence[str], max_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Groups of ``df`` with more than ``max_rows`` rows and the number of parts to split
    each into. At most ``count(df) / max_rows`` rows."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > max_rows)
        .select(*keys, F.ceil(F.col("_rows") / F.lit(max_rows)).cast("int").alias(PARTS))
    )


def with_parts(df: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """Attach ``_parts`` (NULL for ordinary groups) from a hot-group table, for its ``MOST_SPLIT`` largest groups."""
    largest = hot.orderBy(F.col(PARTS).desc(), *keys).limit(MOST_SPLIT)  # the same ones wherever the table is used
    return df.join(F.broadcast(largest), list(keys), "left")


def split_rows(df: DataFrame, spread_cols: Sequence[str]) -> DataFrame:
    """Give every row a salt in ``[0, _parts)`` from a hash of ``spread_cols``; ordinary
    groups get salt 0. Needs ``_parts`` from :func:`with_parts`."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.col(PARTS)).cast("int")
    return df.withColumn(SALT, F.when(F.col(PARTS).isNull(), F.lit(0)).otherwise(salt))


def replicate_rows(df: DataFrame) -> DataFrame:
    """Copy each row of a hot group once per salt, so it meets every part of the other
    side; ordinary groups keep one copy with salt 0. Needs ``_parts``."""
    salts = F.when(F.col(PARTS).isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col(PARTS) - 1))
    return df.withColumn(SALT, F.explode(salts))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    spread_cols: Sequence[str],
    max_rows: int = HOT_GROUP_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Inner equi-join on ``keys`` where hot keys of ``big`` are split across tasks and
    the matching rows of ``small`` are copied to each part. Same rows as a plain join.

    A join that makes far more rows than it reads may be given its number of ``tasks``."""
    hot = hot_groups(big, keys, max_rows)
    left = split_rows(with_parts(big, keys, hot), spread_cols).drop(PARTS)
    right = replicate_rows(with_parts(small, keys, hot)).drop(PARTS)
    if tasks:
        left, right = (side.repartition(tasks, *keys, SALT) for side in (left, right))
    return left.join(right, [*keys, SALT]).drop(SALT)
