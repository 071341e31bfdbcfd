"""Readers for the raw text inputs the jobs receive.

All readers declare their schema; nothing is inferred. A path may be local or a URI of any
store that Spark can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PEOPLE_SCHEMA = "id BIGINT, name STRING, age INT, num_friends INT"
RATINGS_TEXT_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
ITEM_TITLE_SCHEMA = "item_id BIGINT, title STRING"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in a single ``value`` column."""
    return spark.read.text(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    sep: str = ",",
    mode: str = "FAILFAST",
    encoding: str = "UTF-8",
    line_sep: str | None = None,
) -> DataFrame:
    """Headerless, unquoted delimited records with positional, typed fields.

    ``FAILFAST`` (the default) fails the whole read on a record with too few or too many
    fields or a value that does not parse, provided every declared column is read.
    Empty fields read as NULL. ``line_sep`` may be given for files with CRLF line ends;
    by default Spark accepts ``\\n`` and ``\\r\\n``.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", False)
        .option("sep", sep)
        .option("quote", "")
        .option("mode", mode)
        .option("encoding", encoding)
        .option("enforceSchema", True)
    )
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


def read_ratings(
    spark: SparkSession, path: str, sep: str | None = "\t", mode: str = "FAILFAST", null_value: str = "NULL"
) -> DataFrame:
    """Rating records ``user, item, rating, unix seconds`` separated by ``sep``.

    ``sep`` may be a tab, ``::`` or any other literal separator, or ``None`` for any run of
    white space; ``ts`` becomes a UTC instant (``TimestampType``). White space can't show an
    empty field, so a missing rating is written there as the word ``null_value``.
    """
    if sep is None:
        raw = _read_whitespace_fields(spark, path, RATINGS_TEXT_SCHEMA, mode, {"rating": null_value})
    else:
        raw = read_delimited(spark, path, RATINGS_TEXT_SCHEMA, sep=sep, mode=mode)
    return raw.select("user_id", "item_id", "rating", F.timestamp_seconds("ts").alias("ts"))


def _read_whitespace_fields(
    spark: SparkSession, path: str, schema: str, mode: str, null_values: dict[str, str]
) -> DataFrame:
    """Records whose fields are separated by runs of white space; blank lines are skipped.
    ``null_values`` gives the word for NULL of the columns that may be NULL. ``FAILFAST`` fails the
    read on a record with another number of fields or a field that isn't of its type."""
    fields = [f.strip().split(" ") for f in schema.split(",")]
    toks = F.regexp_extract_all(F.col("value"), F.lit(r"\S+"), 0)
    lines = read_lines(spark, path).select(toks.alias("_t")).where(F.size("_t") > 0)
    cols, fits = [], F.size("_t") == len(fields)
    for i, (name, dtype) in enumerate(fields):
        field = F.get("_t", i)
        cols.append(field.try_cast(dtype).alias(name))
        fits &= field.try_cast(dtype).isNotNull() | (field == F.lit(null_values[name]) if name in null_values else F.lit(False))
    if mode == "FAILFAST":
        wrong = F.raise_error(F.concat(F.lit("malformed record: "), F.array_join("_t", " ")))
        lines = lines.select(F.when(fits, F.col("_t")).otherwise(wrong).alias("_t"))
    elif mode == "DROPMALFORMED":
        lines = lines.where(fits)
    return lines.select(*cols)


def read_item_titles(spark: SparkSession, path: str, sep: str = "|", encoding: str = "UTF-8") -> DataFrame:
    """The first two fields (id, title) of a wider separated catalogue; the rest is ignored.

    Text is decoded with ``encoding`` (for example ``ISO-8859-1`` for single-byte files)
    and kept exactly: no quoting, no trimming.
    """
    return (
        spark.read.schema(ITEM_TITLE_SCHEMA)
        .option("header", False)
        .option("sep", sep)
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def parse_vertex_names(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``ID "NAME"`` lines to (id, name) and the columns ``keep``: id before the first white space,
    name between the first two double quotes, kept exactly."""
    parts = F.split(F.col(value), '"')
    return lines.select(
        F.regexp_extract(F.col(value), r"^(\S*)", 1).cast("bigint").alias("id"),
        F.when(F.size(parts) >= 3, F.get(parts, 1)).alias("name"),
        *keep,
    )


def parse_adjacency(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adjacency lines to (id, neighbors): the first token is the vertex, the rest, possibly
    none, its neighbours. Tokens are runs of non-white-space; lines without tokens vanish."""
    toks = F.regexp_extract_all(F.col(value), F.lit(r"\S+"), 0)
    return (
        lines.select(toks.alias("_t"))
        .where(F.size("_t") > 0)
        .select(
            F.get("_t", 0).cast("bigint").alias("id"),
            F.slice("_t", 2, F.size("_t")).cast("array<bigint>").alias("neighbors"),
        )
    )


def read_vertex_names(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse a vertex-name text file."""
    return parse_vertex_names(read_lines(spark, path))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse an adjacency-list text file."""
    return parse_adjacency(read_lines(spark, path))


# One JSON value of a column type; possessive repeats keep long texts quick to match.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_FORMS = {"string": _JSON_STRING, "bigint": r"-?\d+", "int": r"-?\d+", "boolean": "true|false"}
_JSON_NUMBER = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"


def _json_form(dtype: str) -> str:
    return rf"\s*(?:null|{_JSON_FORMS.get(dtype, _JSON_NUMBER)})\s*"


def read_keyed_json(
    spark: SparkSession, path: str, key: tuple[str, str], fields: list[tuple[str, str]]
) -> DataFrame:
    """Read ``JSON key<TAB>JSON value`` lines written by :func:`write_keyed_json`.

    ``key`` is the (name, type) of the key; ``fields`` lists (name, type) of the value: a
    single field reads the value as a scalar, several read the elements of a JSON array.
    A line of any other form fails the whole read.
    """
    forms = ",".join(_json_form(dtype) for _, dtype in fields)
    form = rf"^{_json_form(key[1])}\t" + (forms if len(fields) == 1 else rf"\s*\[{forms}\]\s*") + "$"
    line = F.when(F.col("value").rlike(form), F.col("value")).otherwise(
        F.raise_error(F.concat(F.lit("malformed line: "), F.col("value")))
    )
    parts = F.split(line, "\t", 2)
    value = F.get(parts, 1) if len(fields) > 1 else F.concat(F.lit("["), F.get(parts, 1), F.lit("]"))
    # As strings, numbers keep their text and null stays NULL.
    read = read_lines(spark, path).select(
        F.from_json(F.concat(F.lit("["), F.get(parts, 0), F.lit("]")), "array<string>").alias("_key"),
        F.from_json(value, "array<string>").alias("_values"),
    )
    values = [F.get("_values", i).cast(dtype).alias(name) for i, (name, dtype) in enumerate(fields)]
    return read.select(F.get("_key", 0).cast(key[1]).alias(key[0]), *values)
