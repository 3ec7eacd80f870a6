"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "topic_messages", "drop_lines", "person_lines", "wide_cells", "cell_requests",
    "site_catalog", "page_views", "keyed_ints",
]


def _utf8_replace(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _utf8_valid(b):
    if b is None:
        return None
    try:
        bytes(b).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB over the folder's tables, plus two helpers Python defines: ``utf8_replace``
    (decode with U+FFFD for malformed bytes) and ``utf8_valid``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.create_function("utf8_replace", _utf8_replace, ["BLOB"], "VARCHAR", null_handling="special")
    con.create_function("utf8_valid", _utf8_valid, ["BLOB"], "BOOLEAN", null_handling="special")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return f"{len(a)} vs {len(b)} rows; only in spark: {only_a}; only in sql: {only_b}"


def mismatch_in_duck(con, spark_df, sql: str, scratch: str) -> str:
    """Compare as multisets inside DuckDB: the Spark result is written as Parquet first."""
    spark_df.write.mode("overwrite").parquet(scratch)
    con.execute(f"CREATE OR REPLACE TEMP VIEW got AS SELECT * FROM read_parquet('{scratch}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP VIEW want AS {sql}")
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
    extra = con.execute("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchall()[0][0]
    missing = con.execute("SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchall()[0][0]
    if extra == 0 and missing == 0:
        return ""
    a = con.execute("SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want) LIMIT 5").fetchall()
    b = con.execute("SELECT * FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got) LIMIT 5").fetchall()
    return f"{n_got} vs {n_want} rows; only in spark: {a}; only in sql: {b}"
