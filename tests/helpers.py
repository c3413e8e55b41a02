"""Small helpers shared by the tests."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(decimal.Decimal(v)))
    if isinstance(v, float):
        return ("n", str(decimal.Decimal(repr(v)).normalize()))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def bag(rows):
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def duck(root: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def write_tables(spark, root: str, tables: dict) -> None:
    """Write {name: (rows, ddl schema)} as <root>/<name>.parquet."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
