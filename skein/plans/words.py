"""Word-frequency jobs over the ``book_lines`` table (line_id, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import chapters
from skein.operators import words as ops
from skein.runtime import table

# White space as Python's str.split() sees it, as an RE2 class for DuckDB.
_WS = r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# DuckDB's lower() maps every sigma to the medial form and U+0130 to a bare i; these
# two rewrites give the Unicode default mapping that Spark applies.
_LOWER = (
    "regexp_replace(regexp_replace(lower(replace({x}, 'İ', 'i̇')), "
    "'(\\pL\\pM*)σ(\\PL|$)', '\\1ς\\2', 'g'), '(\\pL\\pM*)σ(\\PL|$)', '\\1ς\\2', 'g')"
)


def _tokens_sql(mode: str, x: str = "value") -> str:
    if mode == "raw":
        return f"regexp_extract_all({x}, '[^{_WS}]+')"
    if mode == "lower":
        return f"regexp_extract_all({_LOWER.format(x=x)}, '[^{_WS}]+')"
    if mode == "word":
        return f"regexp_extract_all({_LOWER.format(x=x)}, '[\\pL\\pN_]+')"
    if mode == "apostrophe":
        return f"list_transform(regexp_extract_all({x}, '[\\pL\\pN_'']+'), lambda t: {_LOWER.format(x='t')})"
    raise ValueError(mode)


def _count_sql(mode: str) -> str:
    return f"SELECT word, count(*) AS count FROM (SELECT unnest({_tokens_sql(mode)}) AS word FROM book_lines) GROUP BY word"


WORD_COUNT_RAW_SQL = _count_sql("raw")
WORD_COUNT_LOWER_SQL = _count_sql("lower")
WORD_COUNT_NORMALIZED_SQL = _count_sql("word")
WORDS_BY_FREQUENCY_SQL = _count_sql("word") + " ORDER BY count, word"
WORDS_BY_FREQUENCY_APOSTROPHE_SQL = _count_sql("apostrophe") + " ORDER BY count, word"
ASCII_CLEAN_WORD_COUNTS_SQL = f"""
SELECT regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') AS word, count
FROM ({WORD_COUNT_RAW_SQL})
WHERE length(regexp_replace(word, '[^\\x00-\\x7F]', '', 'g')) > 0
"""
TOKENIZE_WORDS_SQL = "\nUNION ALL\n".join(
    f"SELECT line_id, '{m}' AS mode, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token "
    f"FROM (SELECT line_id, {_tokens_sql(m)} AS t FROM book_lines)"
    for m in ("raw", "lower", "word", "apostrophe")
)
CHAPTER_KEYWORDS_SQL = f"""
WITH l AS (SELECT *, regexp_matches(value, '^CHAPTER [IVXLCDM]+[{_WS}]*$') AS heading FROM book_lines), n AS (
  SELECT *, count(*) FILTER (heading) OVER (ORDER BY line_id) AS chapter FROM l
), c AS (
  SELECT chapter, word, count(*) AS count FROM (SELECT chapter, unnest({_tokens_sql("word")}) AS word FROM n WHERE NOT heading) GROUP BY ALL
), s AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS chapters FROM c
), r AS (
  SELECT *, round(count * ln((SELECT count(DISTINCT chapter) FROM c) / chapters), 9) AS score FROM s
)
SELECT chapter, CAST(row_number() OVER (PARTITION BY chapter ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, chapters, score
FROM r WHERE score > 0 QUALIFY rank <= 10
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "book_lines")


def word_count_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count(_lines(spark, tables_dir), "raw")


def word_count_lower(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count(_lines(spark, tables_dir), "lower")


def word_count_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count(_lines(spark, tables_dir), "word")


def words_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.words_by_frequency(_lines(spark, tables_dir), "word")


def words_by_frequency_apostrophe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.words_by_frequency(_lines(spark, tables_dir), "apostrophe")


def ascii_clean_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ascii_clean(ops.word_count(_lines(spark, tables_dir), "raw"))


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tokenize_all_modes(_lines(spark, tables_dir), "value", "line_id")


def chapter_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each chapter apart from the others."""
    return chapters.chapter_keywords(_lines(spark, tables_dir))
