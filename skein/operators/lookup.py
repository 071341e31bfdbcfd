"""Enrichment joins against a dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_names(df: DataFrame, names: DataFrame, key: str, name: str, alias: str | None = None) -> DataFrame:
    """Left-join ``names[key, name]`` onto ``df``; a missing key leaves the name NULL.

    The dimension is projected to the two columns first, so only they are scanned. Spark
    broadcasts it when its measured size is under the broadcast threshold and falls back
    to a shuffle join otherwise; the dimension's keys must be unique.
    """
    dim = names.select(F.col(key), F.col(name).alias(alias or name))
    return df.join(dim, key, "left")


def attach_names_to_few(few: DataFrame, names: DataFrame, key: str, name: str, alias: str | None = None) -> DataFrame:
    """Like :func:`attach_names` for a side known to be small (a top-k result).

    The few keys are broadcast into a semi-join, so the dimension streams past them
    without a shuffle and only its matching rows (at most one per key) go on to the left
    join with ``few``."""
    dim = names.select(F.col(key), F.col(name).alias(alias or name))
    hits = dim.join(F.broadcast(few.select(key).distinct()), key, "left_semi")
    return few.join(hits, key, "left")
