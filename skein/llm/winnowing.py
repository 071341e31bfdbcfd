"""Document fingerprints by winnowing.

Every run of ``k`` words is hashed. Of each ``window`` neighbouring hashes the smallest is
chosen, the rightmost one on ties, and kept with its position. Two texts that share a passage of
``window + k - 1`` words always share a fingerprint entry; passages under ``k`` words are never
reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 5
WINDOW = 8
POSITION_BITS = 32


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _word_hashes(text: Column) -> Column:
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _grams(words: Column, k: int) -> Column:
    """Hash of every run of ``k`` words; a shorter text is one run, an empty one none."""
    starts = F.sequence(F.lit(0), F.size(words) - k)
    rolled = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(k)]))
    return F.when(F.size(words) >= k, rolled).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))


def _least_of_two(values: Column, step: int) -> Column:
    """Each value or the one ``step`` places after it, whichever is less."""
    return _once(values, lambda v: F.transform(v, lambda x, i: F.least(x, F.get(v, i + step))))


def _choose(grams: Column, window: int) -> Column:
    """Positions of the chosen hashes, ascending. A hash's leading bits and its position counted
    from the far end share one number, so the least number is the rightmost smallest hash."""
    last = (1 << POSITION_BITS - 1) - 1
    least = F.transform(
        grams, lambda g, i: F.shiftleft(F.shiftrightunsigned(g, POSITION_BITS + 1), POSITION_BITS).bitwiseOR(F.lit(last) - i)
    )
    reach = 1
    while reach < window:  # the least of `reach` neighbours, then of twice as many
        step = min(reach, window - reach)
        least = _least_of_two(least, step)
        reach += step
    windows = F.greatest(F.size(grams) - window + 1, F.least(F.size(grams), F.lit(1)))
    chosen = F.array_distinct(F.slice(least, F.lit(1), windows))
    return F.transform(chosen, lambda m: (F.lit(last) - m.bitwiseAND((1 << POSITION_BITS) - 1)).cast("int"))


def fingerprint(text: Column, k: int = K, window: int = WINDOW) -> Column:
    """Fingerprint of a text: an array of (hash, position of the run's first word), by position.

    Equal texts have equal fingerprints. A null text or one without words has an empty one; a text
    of fewer than ``k`` words has one entry for all of them.
    """

    def entries(grams: Column) -> Column:
        return F.transform(_choose(grams, window), lambda p: F.struct(F.get(grams, p).alias("hash"), p.alias("position")))

    return _once(_word_hashes(text), lambda words: _once(_grams(words, k), entries))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two fingerprints' different hashes, from 0 to 1. Two empty ones are alike."""
    left, right = F.transform(a, lambda e: e["hash"]), F.transform(b, lambda e: e["hash"])
    shared = F.size(F.array_intersect(left, right))
    every = F.size(F.array_union(left, right))
    return F.when(every == 0, F.lit(1.0)).otherwise(shared / every)


def as_text(prints: Column) -> Column:
    """A fingerprint's hashes as one string, sixteen hexadecimal digits each."""
    return F.array_join(F.transform(prints, lambda e: F.lpad(F.hex(e["hash"]), 16, "0")), "")


def fingerprint_documents(docs: DataFrame, k: int = K, window: int = WINDOW) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as doc_id and ``fingerprint``, row by row. Other columns are
    ignored; an empty table gives an empty result."""
    return docs.select("doc_id", fingerprint(F.col("text"), k, window).alias("fingerprint"))
