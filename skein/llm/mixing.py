"""Mix sources to target weights by hash thresholds.

Each source has a target number of words. A document's place in its source is its hash, so a
target is a threshold on the hash: documents below it are taken. The threshold comes from a
histogram of words by hash bucket. Only the bucket in which the target falls is looked into
again, with finer buckets, and no source is ever sorted. Thresholds nest: a larger target
takes every document that a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.words import WORD_PATTERN
from skein.runtime import ensure_checkpoint_dir

BUCKET_BITS = 12
LEVELS = 3  # the last buckets hold 1 / 2**36 of a source each
ALL_BUCKETS = (1 << BUCKET_BITS * LEVELS) - 1


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """``target`` for each row of ``sizes`` (source, source_size; one row per source).

    Sources in ascending order, null last, take the weights in turn, repeating. They share the
    sum of all sizes by weight, but no source gets more than ``max_repeats`` times its size;
    what it can't take goes to the others by weight. So target = min(weight * level, cap) for
    one common level: with the sources in order of cap / weight, it is the first level that the
    next source's cap can hold.
    """
    # The windows without a key run over one row per source.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("_turn", (F.row_number().over(order) - 1) % len(weights))
    capped = ranked.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("_turn") + 1).alias("_weight"),
        (F.col("source_size") * float(max_repeats)).alias("_cap"),
    ).withColumn("_ratio", F.col("_cap") / F.col("_weight"))
    everyone = Window.partitionBy()
    by_ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everyone) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    levelled = capped.withColumn("_level", left / weight_left).withColumn("_rank", F.row_number().over(by_ratio))
    level = F.min_by("_level", F.when(F.col("_level") <= F.col("_ratio"), F.col("_rank"))).over(everyone)
    return levelled.select(
        "source", "source_size", F.least(F.col("_weight") * F.coalesce(level, F.lit(float("inf"))), "_cap").alias("target")
    )


def _bucket(level: int) -> Column:
    """Bucket of a place at ``level``: its leading ``BUCKET_BITS * (level + 1)`` bits."""
    return F.shiftright("_place", BUCKET_BITS * (LEVELS - 1 - level))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document of ``docs`` (``doc_id``, ``source``, ``text``):
    columns doc_id, size (words), source, source_size, target, copies.

    A source with a target of 2.3 times its size gives every document twice, and once more
    those below the hash threshold that makes up 0.3 of its words. A source misses its target
    by no more than half a document. The choice depends on ``doc_id``, source and ``seed``
    alone, so reruns agree. A null text has size 0; a null source is a source of its own; rows
    that repeat a ``doc_id`` are taken or left together. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "source", F.lit(seed)), 64 - BUCKET_BITS * LEVELS)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("_place")).checkpoint()

    first = sized.groupBy("source", _bucket(0).alias("_bucket")).agg(F.sum("size").alias("_words")).checkpoint()
    targets = source_targets(first.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, max_repeats)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("_whole", F.floor(share)).withColumn("_rest", F.col("target") - F.floor(share) * F.col("source_size"))

    # _rest: words still to take inside the bucket that the level looks into.
    histogram, state = first, plan.select(F.col("source").alias("_source"), "_rest")
    for level in range(LEVELS):
        running = Window.partitionBy("source").orderBy("_bucket")
        steps = (
            histogram.join(state, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_upto", F.sum("_words").over(running))
            .withColumn("_before", F.col("_upto") - F.col("_words"))
            .where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_upto")))
        )
        state = steps.select("_source", F.col("_bucket").alias("_edge"), (F.col("_rest") - F.col("_before")).alias("_rest"), "_words")
        if level < LEVELS - 1:
            inside = F.col("source").eqNullSafe(F.col("_source")) & (_bucket(level) == F.col("_edge"))
            histogram = (
                sized.join(state.select("_source", "_edge"), inside)
                .groupBy("source", _bucket(level + 1).alias("_bucket"))
                .agg(F.sum("size").alias("_words"))
            )
            state = state.select("_source", "_rest")
    # The last bucket, about one document, is taken if that comes nearer to the target.
    edge = F.col("_edge") + F.when(F.col("_rest") * 2 > F.col("_words"), 1).otherwise(0)
    thresholds = state.select("_source", edge.alias("_threshold"))
    plan = plan.join(thresholds, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "_rest")

    # A source's plan meets its documents bucket by bucket: the largest source is dealt over
    # 2 ** BUCKET_BITS keys.
    by_bucket = first.select(F.col("source").alias("_of"), "_bucket").join(plan, F.col("_of").eqNullSafe(F.col("source"))).drop("source")
    same = F.col("source").eqNullSafe(F.col("_of")) & (_bucket(0) == F.col("_bucket"))
    extra = F.coalesce(F.col("_place") < F.col("_threshold"), F.lit(False)).cast("long")
    return sized.join(by_bucket, same).select(
        "doc_id", "size", "source", "source_size", "target", (F.col("_whole") + extra).alias("copies")
    )


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as :func:`mix_sources` says."""
    copies = mix_sources(docs, **options).where("copies > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).drop("_copy", "_copies")
