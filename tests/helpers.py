"""Comparison helpers: run a reference statement in DuckDB and compare row multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every parquet table of ``tables_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Collect rows, with timestamps as UTC epoch microseconds."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(field.name).cast("timestamp")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def rows_equal(spark_df: DataFrame, sql: str, tables_dir: str) -> tuple[bool, str]:
    """Compare a Spark result with a reference statement as multisets of rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    s = Counter(_norm(tuple(r)) for r in s_rows)
    d = Counter(_norm(tuple(r)) for r in d_rows)
    if s == d:
        return True, f"{len(s_rows)} rows equal"
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    return False, f"spark {len(s_rows)} rows, sql {len(d_rows)} rows; only spark: {only_s}; only sql: {only_d}"
