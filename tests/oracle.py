"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "ratings titles people weather_obs purchases book_lines graph_lines vertex_names access_log flights points "
    "customer supplier part orders lineitem events nation region"
).split()


def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(norm(float(x), digits) for x in v.toArray())
    return v


def spark_rows(df, digits: int = 9) -> list[tuple]:
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 9) -> list[tuple]:
    return [tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def same_bag(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    key = repr
    sa, sb = sorted(a, key=key), sorted(b, key=key)
    if sa == sb:
        return True, ""
    only_a = [r for r in sa if r not in set(sb)][:5]
    only_b = [r for r in sb if r not in set(sa)][:5]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
