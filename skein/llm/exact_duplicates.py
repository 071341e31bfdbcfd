"""Exact duplicates by a tree-merge of digest runs.

Every input partition is a run: its distinct digests, each with the identifier to keep and
the number of rows. Runs merge in rounds. In a round, groups of ``2 ** fan_bits`` runs
exchange their entries, equal digests of a group meet, and one entry of each survives, until
one run is left, spread over tasks by digest. Ten thousand copies of a text are at most one
entry per run from the first round on, so no task sees a whole group of copies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.runtime import ensure_checkpoint_dir

DIGEST = ["text_sha256", "_bytes"]


def merge_runs(runs: DataFrame, fan_bits: int, keep: str) -> DataFrame:
    """One round: every ``2 ** fan_bits`` neighbouring runs become one. Two entries are the
    same text only if SHA-256 and byte length both agree."""
    best = F.max("keep_id") if keep == "largest" else F.min("keep_id")
    return runs.groupBy(F.shiftright("_run", fan_bits).alias("_run"), *DIGEST).agg(
        best.alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def exact_duplicates(docs: DataFrame, keep: str = "largest", fan_bits: int = 4) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): the identifier that its group of equal
    texts keeps, the group's size and whether this row is the one kept.

    Texts are equal when identical; a null text counts as empty. ``keep`` is "largest" or
    "smallest" identifier. Rows that repeat a kept ``doc_id`` are all marked kept. A null
    ``doc_id`` is kept only if its whole group has none. Other columns are ignored; an empty
    table gives an empty result.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    digests = docs.select(
        "doc_id", F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("_bytes"), F.spark_partition_id().alias("_run")
    ).checkpoint()  # the text is read once; the merge rounds and the join read only digests
    runs = digests.select("_run", *DIGEST, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    last_run = digests.agg(F.max("_run")).first()[0] or 0
    rounds = max(1, math.ceil(last_run.bit_length() / fan_bits))
    for _ in range(rounds):
        runs = merge_runs(runs, fan_bits, keep)
    return digests.join(runs.drop("_run"), DIGEST).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One row for each different text of ``docs``: the one that :func:`exact_duplicates`
    keeps, with all its columns. Rows that repeat both identifier and text count once."""
    kept = exact_duplicates(docs, keep).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    hashed = docs.withColumn("_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    same = hashed["doc_id"].eqNullSafe(kept["_id"]) & (hashed["_sha256"] == kept["_sha"])
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_sha256"]).drop("_sha256")
