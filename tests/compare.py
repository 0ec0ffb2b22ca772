"""Order-free comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Row


def normalize(value):
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_equal(spark_rows, duck_rows) -> tuple[bool, str]:
    a = sorted((normalize(r) for r in spark_rows), key=repr)
    b = sorted((normalize(tuple(r)) for r in duck_rows), key=repr)
    if a == b:
        return True, ""
    only_a = [r for r in a if r not in b][:3]
    only_b = [r for r in b if r not in a][:3]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"


def duck_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("tweet_lines", "tweet_records", "user_tag_sets", "triplet_groups"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()
