"""Chapters of a book held as numbered lines, and the words that set each apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.tokens import WHITE_SPACE_CLASS, tokens
from skein.operators.ranking import grouped_count, rank_within_groups
from skein.runtime import ensure_checkpoint_dir

HEADING = rf"\ACHAPTER [IVXLCDM]+[{WHITE_SPACE_CLASS}]*\z"


def with_chapters(lines: DataFrame, heading: str = HEADING) -> DataFrame:
    """Lines below headings with their ``chapter``: the number of headings so far in order of
    ``line_id``, 0 before the first. The heading lines themselves are left out.

    Lines are dealt out in order, each task counts its own headings, and what earlier tasks counted is
    added from a table with one row per task."""
    ensure_checkpoint_dir(lines.sparkSession)
    placed = lines.select("line_id", "value", F.coalesce(F.col("value").rlike(heading), F.lit(False)).alias("_heading"))
    placed = placed.repartitionByRange("line_id").withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    headings = placed.groupBy("_part").agg(F.count_if("_heading").alias("_n"))
    before = headings.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.count_if("_heading").over(Window.partitionBy("_part").orderBy("line_id"))
    numbered = placed.withColumn("_own", own).where("NOT _heading").join(F.broadcast(before), "_part")
    return numbered.select("line_id", "value", (F.col("_before") + F.col("_own")).alias("chapter"))


def chapter_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each chapter with the highest ``score``: occurrences in the chapter times the
    logarithm of how many times more chapters there are than ``chapters`` with the word, to nine decimals. Words of all
    chapters are left out; ties go by code point."""
    words = with_chapters(lines).select("chapter", F.explode(tokens("value", "word")).alias("word"))
    counts = grouped_count(words, ["chapter", "word"]).checkpoint()
    total = counts.select("chapter").distinct().count()
    score = F.round(F.col("count") * F.log(F.lit(float(total)) / F.col("chapters")), 9)
    scored = counts.join(grouped_count(counts, ["word"], "chapters"), "word").withColumn("score", score).where("score > 0").checkpoint()
    ranked = rank_within_groups(scored, ["chapter"], [F.col("score").desc(), F.col("word").asc()], k, name="rank")
    return ranked.where("rank IS NOT NULL").select("chapter", "rank", "word", "count", "chapters", "score")
