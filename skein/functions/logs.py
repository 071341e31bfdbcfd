"""Common Log Format fields as column expressions.

``host ident user [dd/Mon/yyyy:HH:MM:SS +hhmm] "METHOD path PROTOCOL" status size``, with
an optional quoted referrer and user agent after the size. Each field is the leftmost
match of its own pattern, so a line that matches nothing still yields a row: text fields
become '' and numeric fields NULL. ``\\s`` and ``\\d`` are the ASCII classes.

The same expressions serve batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns of the access-log fields; group 1 is the field, but for the request.
HOST_PATTERN = r"^(\S+)\s"
TIMESTAMP_PATTERN = r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]"
# The endpoint is group 2 before a protocol (3), or 4 when it ends the request. Possessive
# repeats keep a long request without a closing quote from being split in every possible way.
REQUEST_PATTERN = r"\"(\S+)\s(?:(\S++)\s++(\S*)\"|(\S+)\")"
STATUS_PATTERN = r"\s(\d{3})\s"
CONTENT_SIZE_PATTERN = r"\s(\d+)$"

FIELDS = ("host", "timestamp", "method", "endpoint", "protocol", "status", "content_size")


def _digits(captured: Column, dtype: str) -> Column:
    # The patterns capture only ASCII digits, so a non-empty capture always parses; only
    # an absurdly long size could overflow, and try_cast turns that into NULL. Casting
    # only non-empty captures keeps the common "no match" case off the slow path.
    return F.when(captured != F.lit(""), captured.try_cast(dtype))


def status(value: Column | str) -> Column:
    """HTTP status as int; NULL when the line has no three-digit status token."""
    value = F.col(value) if isinstance(value, str) else value
    return _digits(F.regexp_extract(value, STATUS_PATTERN, 1), "int")


def request_time(value: Column | str) -> Column:
    """The instant of the time in the line; NULL without one or when it is no real time."""
    value = F.col(value) if isinstance(value, str) else value
    text = F.regexp_extract(value, TIMESTAMP_PATTERN, 1)
    return F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def request_hour(value: Column | str) -> Column:
    """The full UTC hour of the time in the line; NULL without one or when it is no real time."""
    seconds = F.unix_timestamp(request_time(value))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def log_fields(value: Column | str) -> list[Column]:
    """The seven parsed fields of one log line, named as in ``FIELDS``."""
    value = F.col(value) if isinstance(value, str) else value
    # The request is matched once on the (possibly very long) line; its groups are
    # then taken from that short match, which the pattern matches the same way.
    request = F.regexp_extract(value, REQUEST_PATTERN, 0)
    return [
        F.regexp_extract(value, HOST_PATTERN, 1).alias("host"),
        F.regexp_extract(value, TIMESTAMP_PATTERN, 1).alias("timestamp"),
        F.regexp_extract(request, REQUEST_PATTERN, 1).alias("method"),
        F.concat(F.regexp_extract(request, REQUEST_PATTERN, 2), F.regexp_extract(request, REQUEST_PATTERN, 4)).alias("endpoint"),
        F.regexp_extract(request, REQUEST_PATTERN, 3).alias("protocol"),
        status(value).alias("status"),
        _digits(F.regexp_extract(value, CONTENT_SIZE_PATTERN, 1), "bigint").alias("content_size"),
    ]


def parse_access_log(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("log_id",)) -> DataFrame:
    """Parse raw log lines into typed fields; every input row is kept, junk included."""
    return lines.select(*[F.col(c) for c in keep], *log_fields(value))
