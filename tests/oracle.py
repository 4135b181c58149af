"""Compare a Spark result with an expected-result query run by DuckDB over the same Parquet tables."""

import datetime as dt
import math
import os
from collections import Counter
from importlib import resources

import duckdb

TABLES = (
    "log_topic",
    "stdout_topic",
    "stderr_topic",
    "json_log_topic",
    "log_files",
    "retry_log_topic",
    "tagged_messages",
    "generator_runs",
)


def expected_sql(name: str) -> str:
    return resources.files("logsift.plans").joinpath("sql", f"{name}.sql").read_text()


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(tables_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> str:
    """Empty when the Spark result and the expected result are equal as multisets of rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    s, d = normalised(s_rows), normalised(d_rows)
    if s == d:
        return ""
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return (
        f"spark {sum(s.values())} rows, expected {sum(d.values())} rows\n"
        f"only in spark: {only_s}\nonly in expected: {only_d}"
    )
