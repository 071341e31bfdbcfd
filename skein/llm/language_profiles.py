"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams, from one to ``LONGEST`` characters. A
document's own n-grams, most frequent first, are compared with each profile: every n-gram adds the
number of places by which its two ranks differ, or ``PROFILE`` if the language's profile lacks it. The
language with the smallest sum wins.

N-grams are taken from words of letters, with a space before and after each word, without regard to case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.words import small_batches

LONGEST = 3
PROFILE = 2000  # n-grams in a language's profile
DOCUMENT = 300  # n-grams of a document that are compared, most frequent first
NOT_LETTERS = r"\PL+"
UNDETERMINED = "und"
HASH_BITS = 40
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]  # one for each length
BATCH_BYTES = 1 << 18  # of text; what is made of it stays in a processor's cache
_CHARACTER, _SPACE = np.uint64(21), np.uint64(0x20)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams, and the text each stands in."""
    words = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), NOT_LETTERS, " "), " ")
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    points = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), pc.utf8_length(padded).to_numpy(zero_copy_only=False))
    space, grams, within, found, where = points == _SPACE, points, ~(points == _SPACE), [], []
    for n in range(1, LONGEST + 1):
        if n > 1:  # one character more; a space may only stand at either end
            grams = (grams[:-1] << _CHARACTER) + points[n - 1 :]
            within = ~(space[:-1] & space[1:]) if n == 2 else within[:-1] & ~space[n - 2 : -1]
        found.append(grams[within] * _FACTORS[n - 1] >> np.uint64(64 - HASH_BITS))
        where.append(text[: len(grams)][within])
    return np.concatenate(found), np.concatenate(where)


def count_by_group(grams: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs of group and n-gram, ascending, as one number each, and how often each occurs."""
    pairs = np.sort(group.astype(np.uint64) << np.uint64(HASH_BITS) | grams)
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
    return pairs[starts], np.diff(np.append(starts, len(pairs)))


def split_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups and n-grams of :func:`count_by_group`."""
    return (pairs >> np.uint64(HASH_BITS)).astype(np.int64), (pairs & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64)


def learn_profiles(training: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and ``place`` (from 0) of the ``PROFILE`` most frequent n-grams of each language
    in ``training`` (``text``, ``lang``). All texts count in full."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size=16 << 20):
            langs = batch.column("lang").dictionary_encode()
            coded = pa.RecordBatch.from_arrays([langs.indices, batch.column("text")], ["lang", "text"])
            parts = []
            for part in small_batches([coded], size=BATCH_BYTES):
                grams, text = ngrams(part.column("text"))
                parts.append(count_by_group(grams, part.column("lang").to_numpy()[text]))
            pairs, part = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
            counts = np.bincount(part, np.concatenate([c for _, c in parts]), len(pairs)).astype(np.int64)
            lang, grams = split_pairs(pairs)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)), pa.array(grams), pa.array(counts)], ["lang", "gram", "count"])

    known = training.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    counted = known.mapInArrow(count, "lang string, gram long, count long").groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("count").desc(), "gram"))
    return counted.withColumn("place", place).where(F.col("place") <= PROFILE).select("lang", "gram", (F.col("place") - 1).alias("place"))


class Profiles:
    """All profiles as one table: for each n-gram of any of them, its place in each language."""

    def __init__(self, rows: pa.Table):
        langs = sorted(set(rows.column("lang").to_pylist()))
        self.langs = pa.array([*langs, UNDETERMINED])
        self.grams, row = np.unique(rows.column("gram").to_numpy(), return_inverse=True)
        self.places = np.full((len(self.grams) + 1, len(langs)), PROFILE, np.int64)  # the last row: in no profile
        self.places[row, [langs.index(x) for x in rows.column("lang").to_pylist()]] = rows.column("place").to_numpy()

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Language and score of each text."""
        pairs, counts = count_by_group(*ngrams(texts))
        text, grams = split_pairs(pairs)
        order = np.lexsort((grams, -counts, text))
        text, grams = text[order], grams[order]
        place = np.arange(len(text)) - np.searchsorted(text, text)
        text, grams, place = (x[place < DOCUMENT] for x in (text, grams, place))
        n_langs = len(self.langs) - 1
        if not len(text) or not n_langs:
            return self.langs.take(pa.array(np.full(len(texts), n_langs))), np.zeros(len(texts))
        at = np.searchsorted(self.grams, grams).clip(max=len(self.grams) - 1)
        at[self.grams[at] != grams] = len(self.grams)
        apart = np.where(self.places[at] < PROFILE, np.abs(self.places[at] - place[:, None]), PROFILE)
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        sums, sizes = np.add.reduceat(apart, starts), np.diff(np.append(starts, len(text)))
        lang, score = np.full(len(texts), n_langs), np.zeros(len(texts))
        lang[text[starts]] = sums.argmin(axis=1)  # of equal sums, the first language by name
        score[text[starts]] = 1 - sums.min(axis=1) / (sizes * PROFILE)
        return self.langs.take(pa.array(lang)), score


def identify_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The language of every row of ``docs`` (``doc_id``, ``text``), learnt from the rows of ``training``
    (``text``, ``lang``) that have both: doc_id, lang_pred and ``score``, from 0 (no n-gram in the profile)
    to 1 (the same n-grams in the same order).

    Texts that are null or have no letter are ``und`` with score 0, and so is everything if nothing could be
    learnt. Repeated rows stay repeated. Other columns are ignored; an empty table gives an
    empty result. Every task receives the profiles, ``PROFILE`` n-grams for each language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Profiles(learn_profiles(training).toArrow()))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size=BATCH_BYTES):
            langs, scores = shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), langs, pa.array(scores)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")
