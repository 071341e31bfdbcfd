"""Ranked lexical search of many queries at once, as a product of dense matrices.

The terms of the queries ("items") are a small vocabulary, and only their occurrences matter in the
documents. A tile of documents becomes a matrix of term impacts; its product with the items' term
weights gives the scores of all items in all its documents. All numbers are whole and every partial sum
stays below 2**53, so the products in double precision are exact. Each task keeps its best documents
for each item.

A document's impact for a term grows with its occurrences and shrinks with the document's length;
a term weighs more the fewer documents have it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.words import WordHasher, small_batches

# Bytes that separate terms: ASCII other than letters and digits.
BREAKS = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
ITEMS = 1024  # searched for in one pass over the documents, about
WIDTH = 4096  # terms in one tile
CELLS = 1 << 21  # numbers in a tile of documents
MOST_IMPACT = 10**6
MOST_WEIGHT = (2**53 - 1) // MOST_IMPACT  # what one item's terms may weigh together in one tile
TASKS = 256  # whose best documents are compared at once


def terms(hasher: WordHasher, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all terms, the text each belongs to, and the number of terms of each text."""
    hashes, offsets = hasher(texts)
    sizes = np.diff(offsets)
    return hashes, np.repeat(np.arange(len(sizes)), sizes), sizes


class Items:
    """The terms of some items: their sorted hashes and, for each item, how often it has each."""

    def __init__(self, texts: pa.Array):
        hashes, item, _ = terms(WordHasher(breaks=BREAKS), texts)
        self.vocabulary, column = np.unique(hashes, return_inverse=True)
        pairs, self.repeats = np.unique(column * len(texts) + item, return_counts=True)
        self.columns, self.items = np.divmod(pairs, max(len(texts), 1))
        self.starts = np.zeros(1 << 16, bool)  # leading bits of the hashes
        self.starts[(self.vocabulary >> np.uint64(48)).astype(np.int64)] = True

    def occurrences(self, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, column, count) of every term of the vocabulary in every text."""
        width = max(len(self.vocabulary), 1)
        near = self.starts[(hashes >> np.uint64(48)).astype(np.int64)]
        hashes, text = hashes[near], text[near]
        place = np.searchsorted(self.vocabulary, hashes).clip(max=width - 1)
        met = self.vocabulary[place] == hashes if len(self.vocabulary) else np.zeros(0, bool)
        found, counts = np.unique(text[met] * width + place[met], return_counts=True)
        return *np.divmod(found, width), counts

    def tiles(self, weights: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first column, end, items, matrix): the weights of the terms in these columns for the items
        that have any. No row of a matrix adds up to more than ``MOST_WEIGHT``; if one term alone
        weighs more, because an item repeats it so often, several matrices share its weight."""
        first = 0
        while first < len(self.vocabulary):
            inside = slice(*np.searchsorted(self.columns, [first, first + WIDTH]))
            rows, row = np.unique(self.items[inside], return_inverse=True)
            matrix = np.zeros((len(rows), min(WIDTH, len(self.vocabulary) - first)), np.int64)
            matrix[row, self.columns[inside] - first] = self.repeats[inside] * weights[self.columns[inside]]
            width = max(1, int(np.searchsorted(matrix.cumsum(axis=1).max(axis=0), MOST_WEIGHT, "right")))
            left = matrix[:, :width]
            while left.any():
                part = np.minimum(left, MOST_WEIGHT)
                yield first, first + width, rows, part.astype(np.float64)
                left = left - part
            first += width


def corpus_statistics(docs: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Number of documents with terms, number of all their terms, and for each term of ``items`` the
    number of documents that have it."""
    shared, size = docs.sparkSession.sparkContext.broadcast(items), len(items.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(breaks=BREAKS), np.zeros(size + 2, np.int64)
        for batch in small_batches(batches):
            hashes, text, sizes = terms(hasher, batch.column("text"))
            counts[:size] += np.bincount(shared.value.occurrences(hashes, text)[1], minlength=size)[:size]
            counts[size:] += np.count_nonzero(sizes), sizes.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(counts)], ["place", "count"])

    counted = docs.select("text").mapInArrow(count, "place long, count long").groupBy("place").agg(F.sum("count").alias("count"))
    rows, total = counted.toPandas(), np.zeros(size + 2, np.int64)  # one row for each term of the items
    total[rows["place"]] = rows["count"]
    return int(total[size]), int(total[size + 1]), total[:size]


def term_weights(n_docs: int, holders: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how rare each term is, rounded down."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders], np.int64)


class Best:
    """The ``k`` best documents for each item so far, equal scores by ascending id."""

    def __init__(self, n_items: int, k: int):
        self.k, self.found = k, [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * n_items

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores``: items by documents."""
        least = np.array([s[-1] if len(s) == self.k else 1 for s, _ in self.found])  # an equal score may win by its id
        for item in np.flatnonzero((scores >= least[:, None]).any(axis=1)):
            near = scores[item] >= least[item]
            own, names = np.concatenate([self.found[item][0], scores[item, near]]), np.concatenate([self.found[item][1], ids[near]])
            best = np.lexsort((names, -own))[: self.k]
            self.found[item] = own[best], names[best]


def _search(docs: DataFrame, block: pa.Table, k: int, item_type: str) -> DataFrame:
    """Each task's best documents for the items of ``block``."""
    items, names = Items(block.column("text").combine_chunks()), block.column("item_id").combine_chunks()
    n_docs, n_terms, holders = corpus_statistics(docs, items)
    tiles = list(items.tiles(term_weights(n_docs, holders)))
    shared = docs.sparkSession.sparkContext.broadcast((items, tiles))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, best, (items, tiles) = WordHasher(breaks=BREAKS), Best(len(names), k), shared.value
        height = max(1, CELLS // max(WIDTH, len(names)))
        for batch in small_batches(batches):
            ids = batch.column("doc_id").to_numpy()
            hashes, text, sizes = terms(hasher, batch.column("text"))
            text, column, count = items.occurrences(hashes, text)
            length = 25 + 75 * sizes * n_docs // max(n_terms, 1)
            impact = 10**9 * count // (1000 * count + 8 * length[text])
            for low in range(0, len(ids), height):
                high = min(low + height, len(ids))
                scores = np.zeros((len(names), high - low), np.int64)
                a, b = np.searchsorted(text, [low, high])
                for first, end, rows, weights in tiles:
                    inside = a + np.flatnonzero((column[a:b] >= first) & (column[a:b] < end))
                    impacts = np.zeros((end - first, high - low))
                    impacts[column[inside] - first, text[inside] - low] = impact[inside]
                    scores[rows] += (weights @ impacts).astype(np.int64)
                best.add(ids[low:high], scores)
        item = np.repeat(np.arange(len(names)), [len(s) for s, _ in best.found])
        own, ids = (np.concatenate([f[i] for f in best.found] or [np.zeros(0, np.int64)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([names.take(pa.array(item)), pa.array(ids), pa.array(own)], ["item_id", "doc_id", "score"])

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, f"item_id {item_type}, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (``doc_id``, ``text``) that score highest for each of ``items``
    (``item_id``, ``text``): item_id, rank (from 1), doc_id, score. Equal scores rank by ascending
    ``doc_id``; an item with fewer documents above score 0 has fewer rows.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, A-Z as a-z. Null and empty texts
    have none. Rows that repeat an ``item_id`` make up one item with all their terms. Rows of
    ``docs`` that repeat a ``doc_id`` rank one by one; those without ``doc_id`` count in the
    statistics but don't rank. Other columns are ignored; an empty table on either side gives an
    empty result. The documents are read twice for about every ``ITEMS`` items.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    whole = items.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    blocks = math.ceil(whole.count() / ITEMS)
    result = spark.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for block in range(blocks):
        chosen = whole.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").toArrow()
        if chosen.num_rows:
            result = result.union(_search(docs, chosen, k, kind))
    # Some tasks' best documents first, then the best of those.
    order, rank = [F.col("score").desc(), "doc_id"], F.row_number()
    result = result.withColumn("_slot", F.floor(F.spark_partition_id() / TASKS))
    result = result.withColumn("rank", rank.over(Window.partitionBy("item_id", "_slot").orderBy(*order))).where(F.col("rank") <= k)
    result = result.withColumn("rank", rank.over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)
    return result.select("item_id", "rank", "doc_id", "score")
