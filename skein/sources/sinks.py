"""Writers for saved results.

Every writer refuses to overwrite: saving into an existing folder fails, so a finished
result is never clobbered by a rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, sep: str = ",", compression: str = "none") -> None:
    """Save rows as headerless delimited text part files in a new folder. Spark reads them back the same way with
    any ``compression``, such as ``gzip``."""
    df.write.mode("errorifexists").option("sep", sep).option("header", False).option("compression", compression).csv(path)


def json_scalar(col: Column | str) -> Column:
    """JSON text of one value (a string is quoted and escaped, NULL becomes ``null``)."""
    col = F.col(col) if isinstance(col, str) else col
    wrapped = F.to_json(F.array(col))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def keyed_json_line(key: str, values: list[str]) -> Column:
    """``JSON key<TAB>JSON value``; several values become one JSON array."""
    if len(values) == 1:
        value = json_scalar(values[0])
    else:
        value = F.concat(F.lit("["), F.concat_ws(",", *[json_scalar(v) for v in values]), F.lit("]"))
    return F.concat(json_scalar(key), F.lit("\t"), value).alias("value")


def write_keyed_json(df: DataFrame, key: str, values: list[str], path: str) -> None:
    """Save one ``JSON key<TAB>JSON value`` text line per row in a new folder."""
    df.select(keyed_json_line(key, values)).write.mode("errorifexists").text(path)
