"""Counting, top-k, global ordinals and per-group positions.

Ties are always broken explicitly so that results are fixed: a top-k lists ties by key,
ascending, unless the caller orders otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.skew import HOT_GROUP_ROWS, PARTS, hot_groups, split_rows, with_parts, SALT
from skein.runtime import ensure_checkpoint_dir


def grouped_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per distinct key; NULL keys form their own group. Partial counts are combined
    on the map side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str | None = None) -> DataFrame:
    """The first ``k`` rows under ``order`` (a per-partition top-k merged once, never a
    full sort), optionally numbered 1..k in a ``rank`` column."""
    limited = df.orderBy(*order).limit(k)
    if rank is None:
        return limited
    # The window covers at most k rows.
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def add_ordinal(df: DataFrame, order: Sequence[Column], name: str = "ordinal", total: str | None = None) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order`` and, in a column named
    ``total``, the number of all rows.

    The rows are range-partitioned on the ordering, into ``spark.sql.shuffle.partitions`` ranges
    or as many fewer as Spark finds enough for their size, and sorted within them. The numbering
    inside each partition is fixed by a checkpoint in the shared folder, so a lost executor cannot
    renumber rows. Partition sizes, one row per partition, give the offsets and the total. Rows
    equal under ``order`` receive consecutive positions in no fixed order.

    ``df`` is read twice, once for a sample of the ordering: it should be a table scan or a
    checkpointed result.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    # One row per partition: the unpartitioned windows are over a tiny table.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"), *(
        [F.sum("_n").over(Window.partitionBy()).alias(total)] if total else []
    ))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_row") - F.col("_first"))
        .drop("_part", "_row", "_first", "_offset")
    )


def rank_within_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    max_rank: int,
    name: str = "position",
    max_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """1-based position of every row within its group under ``order``, for positions up to
    ``max_rank``; rows further down get NULL. Every input row is returned once.

    A group with more than ``max_group_rows`` rows is numbered in two rounds: first within
    hash parts of the group, then only the leading ``max_rank`` rows of each part are
    ranked together. No task ever sorts a whole hot group.

    ``df`` is read by several branches (group sizes, ordinary groups, hot groups), so it
    should be cheap to recompute: a table scan, or a checkpointed result.
    """
    cols = df.columns
    hot = hot_groups(df, by, max_group_rows)
    salted = split_rows(with_parts(df, by, hot), cols)
    # Ordinary groups: one window per group, every row shuffled once.
    cold = salted.where(F.col(PARTS).isNull())
    cold = cold.withColumn("_rn", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    cold = cold.withColumn(name, F.when(F.col("_rn") <= max_rank, F.col("_rn")))
    # Hot groups: rank within hash parts, then rank the parts' leading rows together.
    parts = salted.where(F.col(PARTS).isNotNull())
    parts = parts.withColumn("_rn", F.row_number().over(Window.partitionBy(*by, SALT).orderBy(*order)))
    tail = parts.where(F.col("_rn") > max_rank).withColumn(name, F.lit(None).cast("int"))
    head = parts.where(F.col("_rn") <= max_rank)
    head = head.withColumn("_rn2", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    head = head.withColumn(name, F.when(F.col("_rn2") <= max_rank, F.col("_rn2")))
    out = cold.select(*cols, name).unionByName(tail.select(*cols, name)).unionByName(head.select(*cols, name))
    return out.select(*cols, F.col(name).cast("int").alias(name))
