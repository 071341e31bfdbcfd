"""What each quality filter removes, in every order in which the filters can run.

The words of all documents become a sparse document-term matrix in shards of compressed rows (CSR).
Each shard first numbers its own words. The shards' word lists then meet by the words' hashes, and every
shard takes over the code that a word has where it comes first, so no task ever holds the whole
vocabulary. A row's sum
is the document's number of words and its number of entries that of different words, which decide
two of the filters. With the other three, a document has one of 32 patterns of failures; only the
counts of these patterns are worked through for all orders.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.words import small_batches
from skein.runtime import ensure_checkpoint_dir, run_folder

BREAKS = r"[\x20\x09-\x0D]+"
SHARD_BYTES = 8 << 20  # of text
SHARD_BITS = 11  # for the number of a shard among those of one task
PLACE_BITS = 32  # for the place of a word in its shard
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
MARKS = "[#$%&*|]"


def term_shards(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Shards of the document-term matrix of ``docs`` (``text``), each with word codes of its own.

    ``shard`` (its number), ``rows`` (the columns ``keep`` of each document), ``ends`` (where each
    document's entries end), ``terms`` (the entries' places among the words), ``counts`` and ``words``
    (separated by spaces). Lists of numbers are binary, as 32-bit integers."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << SHARD_BITS
        for shard, batch in enumerate(small_batches(batches, size=SHARD_BYTES), first):
            split = pc.split_pattern_regex(pc.fill_null(batch.column("text"), ""), BREAKS)
            words = pc.list_flatten(split)
            text = pc.list_parent_indices(split).to_numpy()
            found = words.dictionary_encode()
            names = found.dictionary
            inside = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # what a leading or last break leaves
            pairs, counts = np.unique(text[inside] * len(names) + found.indices.to_numpy()[inside], return_counts=True)
            row, term = np.divmod(pairs, max(len(names), 1))
            ends = np.searchsorted(row, np.arange(batch.num_rows), "right")
            numbers = [pa.array([x.astype("<i4").tobytes()]) for x in (ends, term, counts)]
            documents, names = (pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (batch.column("row"), names))
            yield pa.RecordBatch.from_arrays([pa.array([shard]), documents, *numbers, pc.binary_join(names, " ")], ["shard", "rows", "ends", "terms", "counts", "words"])

    rows = docs.select(F.struct(*keep).alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(build, f"shard long, rows array<{kind}>, ends binary, terms binary, counts binary, words string")


def document_terms(docs: DataFrame, keep: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The document-term matrix of ``docs`` and its dictionary.

    The dictionary has a ``code`` for each different ``word`` of all documents. The matrix has one row for
    each shard: ``rows``, ``ends``, ``counts`` as in :func:`term_shards`, and ``terms``, the codes of the
    entries as 64-bit integers."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "terms")
    term_shards(docs, keep).write.option("compression", "zstd").parquet(folder)
    shards = spark.read.parquet(folder)
    words = shards.select("shard", F.posexplode(F.split("words", " ")).alias("place", "word"))
    words = words.select(F.shiftleft("shard", PLACE_BITS).bitwiseOR(F.col("place")).alias("entry"), "word")
    coded = words.select("entry", F.min("entry").over(Window.partitionBy(F.xxhash64("word"))).alias("code"))

    def recode(codes: pa.Table, shard: pa.Table) -> pa.Table:
        own = codes.column("code").to_numpy()[np.argsort(codes.column("entry").to_numpy())]
        terms = own[np.frombuffer(shard.column("terms")[0].as_py(), "<i4")].astype("<i8")
        return shard.select(["rows", "ends", "counts"]).append_column("terms", pa.array([terms.tobytes()]))

    local = shards.select("shard", "rows", "ends", "counts", "terms")
    kind = shards.schema["rows"].dataType.simpleString()
    matrix = coded.groupBy(F.shiftright("entry", PLACE_BITS).alias("shard")).cogroup(local.groupBy("shard"))
    dictionary = words.where("word <> ''").join(coded.where("entry = code"), "entry").select("code", "word")
    return matrix.applyInArrow(recode, f"rows {kind}, ends binary, counts binary, terms binary"), dictionary


def word_statistics(matrix: DataFrame) -> DataFrame:
    """For each document of the matrix its kept columns, ``n_words`` and ``n_distinct``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = batch.slice(i, 1)
                counts, ends = (np.frombuffer(shard.column(c)[0].as_py(), "<i4").astype(np.int64) for c in ("counts", "ends"))
                sums, ends = np.append(0, np.cumsum(counts)), np.append(0, ends)
                yield pa.RecordBatch.from_arrays([shard.column("rows").flatten(), pa.array(np.diff(sums[ends])), pa.array(np.diff(ends))], ["row", "n_words", "n_distinct"])

    kind = matrix.schema["rows"].dataType.elementType.simpleString()
    return matrix.select("rows", "ends", "counts").mapInArrow(add, f"row {kind}, n_words long, n_distinct long").select("row.*", "n_words", "n_distinct")


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language, empty if null) and ``failed``, for every row of ``docs`` (``doc_id``,
    ``text``, ``lang``): one bit for each filter that it fails, the lowest for A.

    A: under 200 words. B: under 50 % of its words are different. C: over 3 % capitals A-Z. D: holds one of
    ``#$%&*|``. E: a row with a smaller ``doc_id`` has the same text."""
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    marked = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        (capitals * 100 > F.length(text) * MAX_CAPITALS_PERCENT).alias("capitals"),
        text.rlike(MARKS).alias("marks"),
        F.sha2(text, 256).alias("digest"),
        text.alias("text"),
    )
    ensure_checkpoint_dir(docs.sparkSession)
    matrix, _ = document_terms(marked, ["doc_id", "part", "capitals", "marks", "digest"])
    counted = word_statistics(matrix).checkpoint()
    # A text's first document is looked up by its own id, so that many copies don't meet in one task.
    first = counted.groupBy("digest").agg(F.min("doc_id").alias("_id")).withColumnRenamed("digest", "_digest")
    counted = counted.join(first, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    fails = [
        F.col("n_words") < MIN_WORDS,
        F.col("n_distinct") * 100 < F.col("n_words") * MIN_DISTINCT_PERCENT,
        F.col("capitals"),
        F.col("marks"),
        F.col("_digest").isNull(),
    ]
    return counted.select("doc_id", "part", sum(f.cast("int") * (1 << i) for i, f in enumerate(fails)).alias("failed"))


def interactions(patterns: DataFrame) -> DataFrame:
    """All orders of the filters over ``patterns`` (``part``, ``failed``, and the numbers of documents ``n``,
    ``good`` and ``toxic``); see :func:`audit_filters`."""
    steps = [(("".join(order)), i + 1, 1 << FILTERS.index(f), sum(1 << FILTERS.index(x) for x in order[:i])) for order in permutations(FILTERS) for i, f in enumerate(order)]
    every = F.from_json(F.lit(str([list(map(str, s)) for s in steps]).replace("'", '"')), "array<array<string>>")
    rows = patterns.withColumn("_s", F.explode(every)).select(
        "*", F.col("_s")[0].alias("filter_order"), *[F.col("_s")[i].cast("int").alias(c) for i, c in ((1, "step"), (2, "own"), (3, "earlier"))]
    )
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) > 0, F.col("failed").bitwiseAND(F.col("earlier")) > 0

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0)).cast("long")

    summed = rows.groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "own"))
    return summed.withColumn("shapley", shapley).drop("own")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each ``part`` (language, empty for null) of ``docs`` (``doc_id``, ``text``, ``lang``), each of the 120
    orders of the filters A to E and each ``step`` of it, numbers of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail its filter but were removed before), ``unique_fails`` (fail no other
    filter), ``good_lost`` and ``toxic_lost`` (removed though ``labels`` call them so), and ``shapley``, what the
    filter removes summed over all orders. :func:`failed_filters` describes the filters.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) may repeat a ``doc_id``: one row that says so is enough.
    Every row of ``docs`` counts, also with a repeated or null ``doc_id``; a null counts as the greatest, and rows
    that repeat both id and text don't make each other duplicates. A null text is empty. Other columns are
    ignored; an empty table gives an empty result.
    """
    named = labels.groupBy(F.col("doc_id").alias("_of")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = failed_filters(docs).join(named, F.col("doc_id") == F.col("_of"), "left")
    return interactions(marked.groupBy("part", "failed").agg(F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]))
