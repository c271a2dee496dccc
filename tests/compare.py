"""Row-for-row comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["feed_pages", "dealers", "dealer_uploads", "auction_archive", "car_make", "car_model",
          "vehicles", "odometer", "auctions", "daily_views"]


def canon(v):
    """A comparable text form of one value from either engine."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else repr(round(v, 9))
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), canon(x)) for k, x in v.items()))
    return str(v)


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> str:
    """'' when both give the same multiset of rows, else a short report."""
    cols, drows = duck_rows(tables_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: {spark_df.columns} vs {cols}"
    s = Counter(tuple(canon(x) for x in r) for r in spark_df.collect())
    d = Counter(tuple(canon(x) for x in r) for r in drows)
    if s == d:
        return ""
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return (f"spark {sum(s.values())} rows, duckdb {sum(d.values())} rows\n"
            f"only spark: {only_s}\nonly duckdb: {only_d}")
