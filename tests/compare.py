"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

FEED_TABLES = ("raw_dividends", "bronze_landed", "dividend_messages")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else str(v)
    if isinstance(v, float):
        # Doubles from pow() may differ in the last bits between the JVM and DuckDB.
        return None if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, data_dir: str, sql: str) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result; empty when they agree."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    s = Counter(tuple(norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(norm(v) for v in r) for r in d_rows)
    if s != d:
        only_s, only_d = s - d, d - s
        problems.append(f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}; "
                        f"only spark {sum(only_s.values())}, only duckdb {sum(only_d.values())}")
        for r in list(only_s)[:3]:
            problems.append(f"  spark : {r}")
        for r in list(only_d)[:3]:
            problems.append(f"  duckdb: {r}")
    return problems
