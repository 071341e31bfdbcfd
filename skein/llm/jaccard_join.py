"""Similarity join on sets of word shingles, light sets apart from heavy ones.

Two sets with a Jaccard similarity of at least ``t`` share all but a few of their elements, so
under any common order of all elements they share one among the first few of each, and two
among the first few and one more. Large (heavy) sets are found through inverted lists of those
first elements. Small (light) sets list all pairs of them instead: more entries, but hardly
ever shared by chance. The size at which one turns into the other is the one with the least
estimated cost.

Elements are ordered by how common they are, so widely shared passages come last and make no
long lists. Documents with equal sets are one node. In each list the smallest document is
compared with the others first; afterwards only pairs that are not yet connected need comparing.

In a large group of near copies, many are just short of being alike to the first, and would still meet all of it.
So in long lists all are compared with a second document too, the one with the fewest rare shingles, which
is closest to what the group has in common. Of those left, two that are similar either share a rare shingle,
and meet in its short list, or share only frequent ones. Documents with many rare shingles have too few
frequent ones for that and leave the long lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.components import connected_components
from skein.llm.words import WordHasher, chain, mix, small_batches
from skein.runtime import ensure_checkpoint_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 80
COUNT_BITS = 20  # elements are counted in this many hash buckets; the order needs no exact counts
BLOCKS = 64
MOST = 2**31 - 1  # a fuller bucket counts as so full
MAX_SIZE = 4096  # larger sets share the last bin of the size histogram
PROFILE = 128  # buckets in which a set's elements are counted, to rule out pairs cheaply
BROADCAST_ROWS = 1_000_000
LONG_LIST = 32  # documents; in longer lists not every two are paired


def _small(df: DataFrame) -> DataFrame:
    """``df`` of a few narrow columns, broadcast if it has no more than ``BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


class Shingler:
    """Sets of shingle hashes of the texts of an Arrow array."""

    def __init__(self, words: int = SHINGLE_WORDS):
        self.words, self.hasher = words, WordHasher()

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The different shingles of each text, ascending. A text of fewer words is one shingle; one
        without words has none."""
        hashes, offsets = self.hasher(texts)
        rolled = hashes
        for i in range(1, self.words):
            rolled = chain(rolled[:-1], hashes[i:])
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if b - a >= self.words:
                yield np.unique(rolled[a : b - self.words + 1])
            else:
                short = hashes[a : a + 1]
                for i in range(a + 1, b):
                    short = chain(short, hashes[i : i + 1])
                yield short if b > a else hashes[:0]


def _summed(blocks: DataFrame, *keys: str) -> DataFrame:
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.minimum(sum(np.frombuffer(c, "<i4").astype(np.int64) for c in rows["counts"]), MOST).astype("<i4")
        return pd.DataFrame({"part": [rows["part"].iloc[0] // BLOCKS], "block": [rows["block"].iloc[0]], "counts": [total.tobytes()]})

    return blocks.groupBy(*keys).applyInPandas(add, "part int, block int, counts binary")


def element_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many sets hold an element of each hash bucket, and how many sets there are of each size:
    two arrays of fixed length, summed over all documents in two rounds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts = Shingler(), np.zeros((1 << COUNT_BITS) + BLOCKS * MAX_SIZE, np.int64)
        for batch in small_batches(batches):
            sets = list(shingles(batch.column("text")))
            buckets = np.concatenate(sets) >> np.uint64(64 - COUNT_BITS)
            counts += np.bincount(buckets.astype(np.int64), minlength=len(counts))
            counts[1 << COUNT_BITS :] += np.bincount([min(len(s), MAX_SIZE - 1) for s in sets], minlength=BLOCKS * MAX_SIZE)
        parts = [c.tobytes() for c in np.split(np.minimum(counts, MOST).astype("<i4"), BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BLOCKS, dtype=np.int32)), pa.array(parts)], ["block", "counts"])

    counted = docs.select("text").mapInArrow(count, "block int, counts binary").withColumn("part", F.spark_partition_id())
    rows = _summed(_summed(counted.withColumn("slot", F.floor(F.col("part") / BLOCKS)), "block", "slot"), "block").orderBy("block").collect()
    total = np.concatenate([np.frombuffer(r["counts"], "<i4") for r in rows]).astype(np.int64) if rows else np.zeros((1 << COUNT_BITS) + MAX_SIZE, np.int64)
    return total[: 1 << COUNT_BITS], total[1 << COUNT_BITS :][:MAX_SIZE]


def prefix_size(n: np.ndarray | int, shared: int) -> np.ndarray | int:
    """Of two similar sets of which one has ``n`` elements, so many first elements of it hold at
    least ``shared`` common ones."""
    return n - -(-MIN_PERCENT * n // 100) + shared


def light_limit(counts: np.ndarray, sizes: np.ndarray) -> int:
    """Size up to which sets list pairs of elements: where listed entries and expected chance
    meetings cost least."""
    n = np.arange(len(sizes))
    ordered = np.sort(counts)
    rarest = ordered[np.cumsum(ordered) * 100 <= counts.sum() * (100 - MIN_PERCENT)]  # what the first elements are like
    # Beyond the mean of all buckets, which is what different elements in one bucket make up.
    meetings = max(0.0, float((rarest.astype(float) ** 2).sum() / max(1, rarest.sum()) - counts.mean()))
    pairs = prefix_size(n, 2) * (prefix_size(n, 2) - 1) / 2
    scans = prefix_size(n, 1) * (1 + meetings)
    light, heavy = np.cumsum(sizes * pairs), np.cumsum((sizes * scans)[::-1])[::-1]
    return int(np.argmin(light + np.append(heavy[1:], 0)))


def signatures(docs: DataFrame, counts: np.ndarray, limit: int) -> DataFrame:
    """doc_id, n_shingles, ``set_key`` (hash of the whole set), ``profile`` (its elements counted in
    ``PROFILE`` hash buckets; null if a count does not fit) and ``entries``: the inverted lists in which the document stands."""
    common = docs.sparkSession.sparkContext.broadcast(counts.astype(np.int32))  # 2**COUNT_BITS numbers

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, order = Shingler(), common.value
        for batch in small_batches(batches):
            sizes, keys, entries, profiles = [], [], [], []
            for found in shingles(batch.column("text")):
                n = len(found)
                sizes.append(n)
                keys.append(int(mix(found).sum(dtype=np.uint64).astype(np.int64)))
                profile = np.bincount((found % np.uint64(PROFILE)).astype(np.int64), minlength=PROFILE)
                profiles.append(profile)
                if n < 4:  # a similar set is an equal one
                    entries.append(found[:0].astype(np.int64))
                    continue
                first = found[np.lexsort((found, order[(found >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]))[: prefix_size(n, 2)]]
                own = []
                if n <= limit:
                    a, b = np.triu_indices(len(first), 1)
                    own.append(chain(first[a], first[b]))
                if n * 100 >= MIN_PERCENT * limit:  # may be similar to a set above the limit
                    own.append(first[: prefix_size(n, 1)])
                entries.append(np.concatenate(own).view(np.int64))
            ends = np.cumsum([0, *map(len, entries)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(entries)))
            full = pa.array([bool(p.max() > 32767) for p in profiles])
            counted = pa.array(np.minimum(np.concatenate(profiles), 32767).astype(np.int16))
            profiled = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * PROFILE), counted, mask=full)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), profiled, lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "profile", "entries"])

    schema = "doc_id long, n_shingles long, set_key long, profile array<smallint>, entries array<long>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, schema)


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and the whole set ``shingles`` of the documents that ``wanted`` (``doc_id``) names."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler()
        for batch in small_batches(batches):
            sets = [s.view(np.int64) for s in shingles(batch.column("text"))]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]).astype(np.int32)), pa.array(np.concatenate(sets)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(_small(wanted), "doc_id", "left_semi")
    return texts.mapInArrow(collect, "doc_id long, shingles array<long>")


def _similar(shared: Column, left: Column, right: Column) -> Column:
    """Whether sets of these sizes with so many shared elements are similar enough."""
    shared = shared.cast("long")
    return shared * 100 >= (left + right - shared) * MIN_PERCENT


def similar_pairs(docs: DataFrame, signed: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of documents whose whole sets are similar enough.

    Two sets share at most as many elements as their profiles do, bucket by bucket; whole sets are
    only fetched for pairs that this leaves, and for those of which one has no profile."""
    sizes = signed.select("doc_id", "n_shingles", "profile")
    profiled = _small(pairs).join(sizes.toDF("a", "n", "_left"), "a")
    profiled = profiled.join(sizes.toDF("b", "m", "_right"), "b")
    most = F.aggregate(F.zip_with("_left", "_right", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    possible = profiled.where(most.isNull() | _similar(most, F.col("n"), F.col("m"))).select("a", "b").distinct().checkpoint()
    wanted = possible.select(F.col("a").alias("doc_id")).union(possible.select("b")).distinct()
    sets = shingle_sets(docs, wanted).checkpoint()
    both = possible.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(_similar(shared, F.size("left"), F.size("right"))).select("a", "b").distinct()


def _open(lists: DataFrame) -> DataFrame:
    """The inverted ``lists`` with documents of several components: with ``least``, the size of the smallest set in the
    list, and ``length``, the number of its documents."""
    shared = lists.groupBy("entry").agg(F.min("component").alias("_low"), F.max("component").alias("_high"), F.min("n").alias("least"), F.count("*").alias("length"))
    return lists.join(shared.where("_low <> _high").select("entry", "least", "length"), "entry")


def _placed(lists: DataFrame, components: DataFrame) -> DataFrame:
    """``lists`` with the ``component`` of each node, itself if it is linked with none."""
    return lists.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _sizes_fit(n: Column, m: Column) -> Column:
    return (n * 100 >= m * MIN_PERCENT) & (m * 100 >= n * MIN_PERCENT)


def split_long_lists(docs: DataFrame, lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two kinds of lists in which all similar documents of the long inverted ``lists`` still meet.

    The first (``entry``, ``node``, ``n``) has a list for each shingle that at most ``LONG_LIST`` of the documents hold. Documents
    that meet in none of them share only frequent shingles. Similar sets of n and m elements share at least 4/9 of n + m
    of them (for 80 %), so the frequent shingles of a document bound the size of such a partner: ``most``. The second kind
    is ``lists`` without documents that are too large or small for any such partner, with ``most`` and ``rare``, the number of
    a document's other shingles."""
    sets = shingle_sets(docs, lists.select(F.col("node").alias("doc_id")).distinct()).distinct().checkpoint()
    elements = sets.select(F.col("doc_id").alias("node"), F.explode("shingles").alias("entry"))
    frequent = elements.groupBy("entry").agg(F.count("*").alias("_held")).where(F.col("_held") > LONG_LIST).select("entry").checkpoint()
    few = elements.join(_small(frequent), "entry", "left_anti").checkpoint()
    counted = lists.join(few.groupBy("node").agg(F.count("*").alias("rare")), "node", "left").withColumn("rare", F.coalesce("rare", F.lit(0)))
    bounded = counted.withColumn("most", F.floor((F.col("n") - F.col("rare")) * (100 + MIN_PERCENT) / MIN_PERCENT) - F.col("n"))
    smallest = F.greatest(F.col("least"), F.ceil(F.col("n") * MIN_PERCENT / 100))
    # Of the rare shingles, rarest first, similar sets share one among the first few too.
    shared = F.greatest(F.lit(1), F.ceil(F.col("n") * MIN_PERCENT / 100) - (F.col("n") - F.col("rare")))
    firsts = counted.select("node", "n", (F.col("rare") - shared + 1).alias("_firsts")).distinct()
    ranked = few.join(few.groupBy("entry").agg(F.count("*").alias("_held")), "entry")
    ranked = ranked.withColumn("_rank", F.row_number().over(Window.partitionBy("node").orderBy("_held", "entry")))
    few = ranked.join(firsts, "node").where("_rank <= _firsts AND _held > 1").select("entry", "node", "n")
    return few, bounded.where(F.col("most") >= smallest).select("entry", "node", "n", "rare", "most").checkpoint()


def _centred(lists: DataFrame) -> DataFrame:
    """``lists`` with the ``centre`` of each, the document with the fewest rare shingles, and its component, ``main``."""
    centre = F.min(F.struct("rare", "node", "component")).alias("_centre")
    return lists.join(lists.groupBy("entry").agg(centre), "entry").withColumns({"centre": F.col("_centre.node"), "main": F.col("_centre.component")}).drop("_centre")


def _pairs_of_short_lists(lists: DataFrame) -> DataFrame:
    """Every two documents of different components and fitting sizes in one of the short ``lists``. Lists of the same documents
    count once, as near copies meet in many."""
    members = F.sort_array(F.collect_set(F.struct("component", "node", "n"))).alias("members")
    groups = lists.groupBy("entry").agg(members).where(F.col("members")[0]["component"] < F.element_at("members", -1)["component"])
    one = groups.select("members").distinct().select("members", F.explode("members").alias("one"))
    others = F.filter("members", lambda x: (x["component"] > F.col("one.component")) & _sizes_fit(x["n"], F.col("one.n")))
    return one.select(F.col("one.node").alias("a"), F.explode(others).alias("_other")).select("a", F.col("_other.node").alias("b"))


def _pairs_of_long_lists(lists: DataFrame) -> DataFrame:
    """Every two documents of different components in one of the ``lists`` of frequent shingles that may be similar by
    ``most``. One of them is always outside the component of the list's centre, which in a group of near copies is nearly all."""
    lists = _centred(_open(lists))
    right = lists.select("entry", F.col("node").alias("b"), F.col("n").alias("m"), F.col("component").alias("_other"), F.col("most").alias("_most"))
    once = (F.col("_other") == F.col("main")) | (F.col("component") < F.col("_other"))
    fits = _sizes_fit(F.col("n"), F.col("m")) & (F.col("m") <= F.col("most")) & (F.col("n") <= F.col("_most"))
    met = lists.where("component <> main").join(right, "entry").where((F.col("component") != F.col("_other")) & once & fits)
    return met.select(F.col("node").alias("a"), "b")


def unconnected_pairs(short: DataFrame, long: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs (``a`` < ``b``) of documents in one of the ``short`` lists (``entry``, ``node``, ``n``) or of the ``long`` ones of
    :func:`split_long_lists` that belong to different ``components`` and may yet be similar."""
    met = _pairs_of_short_lists(_placed(short, components)).union(_pairs_of_long_lists(_placed(long, components)))
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): n_shingles, the size of its set of five-word
    shingles, and component_id, the smallest ``doc_id`` reachable over links. Two documents link
    when their sets have a Jaccard similarity of 80 % or more; A-Z count as a-z.

    A document of one to four words has one shingle of all its words; a null or empty text has
    none and links with nothing. Rows that repeat a ``doc_id`` must repeat its text too. Other
    columns are ignored; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts, sizes = element_counts(docs)
    signed = signatures(docs, counts, light_limit(counts, sizes)).checkpoint()
    nodes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node")).checkpoint()

    copies = signed.join(nodes, "set_key").where("doc_id <> node").select("doc_id").distinct()
    firsts = signed.where(F.size("entries") > 0).join(_small(copies), "doc_id", "left_anti")
    listed = firsts.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), F.explode("entries").alias("entry"))
    shared = listed.groupBy("entry").agg(F.min("node").alias("head"), F.max("node").alias("_last")).where("head <> _last").drop("_last")
    lists = listed.join(shared, "entry").checkpoint()  # only entries that several documents have

    compared = lists.where("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct().checkpoint()
    links = similar_pairs(docs, signed, compared).checkpoint()
    linked = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))  # enough to leave out many connected pairs
    listed = _open(_placed(lists.select("entry", "node", "n"), linked)).checkpoint()
    few, long = split_long_lists(docs, listed.where(F.col("length") > LONG_LIST))
    central = _centred(_open(_placed(long, linked))).where("component <> main")
    central = central.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct().join(compared, ["a", "b"], "left_anti").checkpoint()
    if not central.isEmpty():
        compared, links = compared.union(central), links.union(similar_pairs(docs, signed, central)).checkpoint()
    components = connected_components(links)

    short = listed.where(F.col("length") <= LONG_LIST).select("entry", "node", "n").union(few)
    rest = unconnected_pairs(short, long, components).join(compared, ["a", "b"], "left_anti").checkpoint()
    if not rest.isEmpty():
        components = connected_components(links.union(similar_pairs(docs, signed, rest)))

    named = nodes.join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("_component"))
    whole = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    return whole.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("_component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group that :func:`near_duplicates` finds, the one with the smallest
    ``doc_id``, with all its columns; rows that repeat it count once."""
    dropped = near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
