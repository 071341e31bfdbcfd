"""Quality selection by importance resampling.

Two generative models over hashed word n-grams, one of target text and one of all text, give
each document the log ratio of its probabilities. Gumbel top-k then draws documents without
replacement in proportion to those importance weights: the k largest sums of log weight and
Gumbel noise. How many are drawn follows from the corpus: as many as weigh more than the boundary
between the labelled documents of good and of bad quality.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.words import WordHasher, chain, small_batches
from skein.runtime import ensure_checkpoint_dir

BUCKETS = 1 << 16
LABELS = 50_000  # labelled documents used for fitting, at most
PRIOR = 100  # a word seen in few labelled documents says little
FEATURES = 1000  # of about 500 words
BINS = 4096


class Features:
    """Hashed features of each text: its words and its pairs of neighbouring words. Pairs of
    twice the same word share one bucket, so that repetition counts whatever the word."""

    def __init__(self):
        self.hasher = WordHasher(lower=False)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(bucket, text index) of every feature."""
        words, offsets = self.hasher(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(offsets))
        pairs = chain(words[:-1], words[1:])
        pairs[words[:-1] == words[1:]] = 0
        within = text[:-1] == text[1:]
        buckets = np.concatenate([words, pairs[within]]) % np.uint64(BUCKETS)
        return buckets.astype(np.int64), np.concatenate([text, text[:-1][within]])


def draw_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` of ``LABELS`` labelled documents, drawn by hash, and whether they are ``_target`` text."""
    drawn = labels.where("quality IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELS)
    return drawn.groupBy("doc_id").agg((F.min("quality") == 1).alias("_target"))


def fit_weights(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Log ratio of target to raw probability for each feature bucket.

    The raw model counts all of ``docs``; the target model those that ``target`` marks so, and leans
    on the raw model with the weight of ``PRIOR`` counts in each bucket."""
    marked = docs.select("doc_id", "text").join(F.broadcast(target), "doc_id", "left").select("text", F.coalesce("_target", F.lit(False)).alias("target"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, counts = Features(), np.zeros((2, BUCKETS), np.int64)
        for batch in small_batches(batches):
            buckets, text = features(batch.column("text"))
            chosen = batch.column("target").to_numpy(zero_copy_only=False).astype(bool)[text]
            counts[0] += np.bincount(buckets, minlength=BUCKETS)
            counts[1] += np.bincount(buckets[chosen], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts[0]), pa.array(counts[1])], ["bucket", "n_raw", "n_target"])

    counted = marked.mapInArrow(count, "bucket long, n_raw long, n_target long")
    rows = counted.groupBy("bucket").agg(F.sum("n_raw").alias("n_raw"), F.sum("n_target").alias("n_target")).toPandas()  # BUCKETS rows
    raw, wanted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[rows["bucket"]], wanted[rows["bucket"]] = rows["n_raw"], rows["n_target"]
    if not wanted.sum():
        return np.zeros(BUCKETS)  # nothing is known of the target: every document weighs the same
    raw = (raw + 1) / (raw.sum() + BUCKETS)
    target = raw * (wanted + PRIOR) / (wanted.sum() * raw + PRIOR)
    return np.log(target / target.sum()) - np.log(raw)


def log_weights(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every row of ``docs``: the log ratio for ``FEATURES``
    features of its text, so that long documents do not outweigh short ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in small_batches(batches):
            buckets, text = features(batch.column("text"))
            total = np.bincount(text, weights[buckets], minlength=batch.num_rows)
            total *= FEATURES / np.bincount(text, minlength=batch.num_rows).clip(1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total)], ["doc_id", "log_weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, log_weight double")


def kth_largest(values: DataFrame, column: str, k: int) -> float | None:
    """The ``k``-th largest value of a column without sorting it: histograms narrow down the
    bin that holds it until a small top-k decides."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    above, inside = 0, values
    while low is not None and low < high:
        width = (high - low) / BINS
        bin_of = F.least(F.floor((F.col(column) - low) / width), F.lit(BINS - 1))
        bins = sorted(inside.groupBy(bin_of.alias("bin")).agg(F.count("*"), F.min(column), F.max(column)).collect(), reverse=True)  # BINS rows
        for _, n, least, most in bins:
            if above + n >= k:
                break
            above += n
        low, high = least, most
        inside = values.where(F.col(column).between(low, high))
    return low


def fit_boundary(scored: DataFrame, target: DataFrame) -> float:
    """The log weight that best parts target documents from the other labelled ones: the smallest sum
    of the share of the former below it and the share of the latter above it, so that it does not
    matter how many of each are labelled. It lies halfway between the two nearest documents."""
    weights = scored.join(F.broadcast(target), "doc_id").groupBy("doc_id").agg(F.min("_target").alias("good"), F.avg("log_weight").alias("weight"))
    rows = weights.toPandas().sort_values("weight")  # at most LABELS rows
    good, weight = rows["good"].to_numpy(bool), rows["weight"].to_numpy(float)
    if good.all():
        return -math.inf
    if not good.any():
        return math.inf
    below = lambda chosen: np.concatenate([[0], np.cumsum(chosen)]) / chosen.sum()
    edges = np.concatenate([[-np.inf], weight, [np.inf]])
    wrong = np.where(edges[:-1] < edges[1:], below(good) + 1 - below(~good), np.inf)  # equal weights stay together
    best = int(np.argmin(wrong))
    return float((edges[best] + edges[best + 1]) / 2)


def select_by_importance(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 11) -> DataFrame:
    """The documents drawn from ``docs`` (``doc_id``, ``text``): doc_id, log_weight.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) name the target text. The number of draws is
    ``share`` of all documents, by default the number of those on the good side of
    :func:`fit_boundary`. A null or empty text has log weight 0. Rows that repeat a ``doc_id`` are
    drawn by their own texts. Without labels of quality 1 all weights are equal, and none is drawn
    by default; without labels of another quality, or any labels, all documents are. An empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    target = draw_labels(labels).checkpoint()
    scored = log_weights(docs, fit_weights(docs, target))
    unit = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    drawn = scored.withColumn("_key", F.col("log_weight") - F.log(-F.log(unit))).checkpoint()
    if share is None:
        k = drawn.where(F.col("log_weight") >= F.lit(fit_boundary(drawn, target))).count()
    else:
        k = math.ceil(share * drawn.count())
    least = kth_largest(drawn, "_key", k) if k else None
    return drawn.where(F.col("_key") >= F.lit(least) if least is not None else F.lit(False)).drop("_key")
