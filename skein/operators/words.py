"""Word frequencies under the four tokenizer rules of :mod:`skein.functions.tokens`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.tokens import MODES, strip_non_ascii, tokens
from skein.operators.ranking import grouped_count


def tokenize(lines: DataFrame, mode: str = "raw", value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, 1-based ``position`` and ``token``."""
    return lines.select(*keep, F.posexplode(tokens(value, mode)).alias("position", "token")).withColumn(
        "position", (F.col("position") + 1).cast("int")
    )


def tokenize_all_modes(lines: DataFrame, value: str = "value", key: str = "line_id") -> DataFrame:
    """Token occurrences of every line under each of the four rules, tagged by mode."""
    per_mode = F.array(*[F.struct(F.lit(m).alias("mode"), tokens(value, m).alias("toks")) for m in MODES])
    return (
        lines.select(key, F.inline(per_mode))
        .select(key, "mode", F.posexplode("toks").alias("position", "token"))
        .withColumn("position", (F.col("position") + 1).cast("int"))
    )


def word_count(lines: DataFrame, mode: str = "raw", value: str = "value") -> DataFrame:
    """Occurrences per distinct token. Counting is partial per task, then merged."""
    words = lines.select(F.explode(tokens(value, mode)).alias("word"))
    return grouped_count(words, ["word"])


def words_by_frequency(lines: DataFrame, mode: str = "word", value: str = "value") -> DataFrame:
    """Word counts ascending by count (numerically), ties by word in code-point order."""
    return word_count(lines, mode, value).orderBy(F.col("count").asc(), F.col("word").asc())


def ascii_clean(counts: DataFrame) -> DataFrame:
    """Strip non-ASCII characters from counted words and drop words left empty. Counts are
    not regrouped, so words that become equal keep separate rows."""
    return counts.select(strip_non_ascii("word").alias("word"), "count").where(F.length("word") > 0)
