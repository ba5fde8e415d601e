"""Helpers to compare Spark results with DuckDB reference SQL as multisets."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["clickstream", "user_profiles", "releases", "kpi_targets"]


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def diff(spark_rows, ref_rows, places: int = 6) -> tuple[Counter, Counter]:
    a, b = as_multiset(spark_rows, places), as_multiset(ref_rows, places)
    return a - b, b - a
