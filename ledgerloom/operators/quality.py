"""Constraint checks as data-quality jobs: every violation becomes a row.

All checks are joins and aggregations: anti joins for foreign keys, grouped counts for
uniqueness, byte lengths for declared widths. Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.numbering import dense_number


def orphans(child: DataFrame, child_table: str, key: str, fk: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no ``parent_key``; NULL always passes."""
    keys = parent.select(F.col(parent_key).alias(fk)).where(F.col(fk).isNotNull())
    return (
        child.where(F.col(fk).isNotNull())
        .join(keys, fk, "left_anti")
        .select(
            F.lit(child_table).alias("child_table"),
            F.lit(fk).alias("fk_column"),
            F.col(key).cast("bigint").alias("child_key"),
            F.col(fk).cast("bigint").alias("fk_value"),
        )
    )


def overlong(df: DataFrame, table: str, key: str, column: str, max_bytes: int) -> DataFrame:
    """Rows whose ``column`` is longer than ``max_bytes`` bytes of UTF-8; NULL passes."""
    n = F.octet_length(F.col(column))
    return df.where(n > max_bytes).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(key).cast("bigint").alias("row_key"),
        n.cast("bigint").alias("byte_length"),
    )


def key_violations(df: DataFrame, table: str, column: str, empty_is_null: bool = False) -> DataFrame:
    """``not_null`` (one row counting NULL, and optionally empty, values) and ``unique`` (one
    row per repeated value) violations of a key column. Counts are aggregated map-side."""
    c = F.col(column)
    missing = c.isNull() | (c.cast("string") == "") if empty_is_null else c.isNull()
    nulls = df.agg(F.count_if(missing).alias("rows")).where(F.col("rows") > 0).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("not_null").alias("rule"),
        F.lit(None).cast("string").alias("value"), F.col("rows").cast("bigint").alias("rows"),
    )
    repeated = (
        df.where(~missing)
        .groupBy(c.alias("_v"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("unique").alias("rule"),
            F.col("_v").cast("string").alias("value"), F.col("rows").cast("bigint").alias("rows"),
        )
    )
    return nulls.unionByName(repeated)


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_wins(rows: DataFrame, key: str, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, repeats): per ``key`` the first row in ``order`` is kept and every
    later row, identical copies included, is a repeat. Rows are ranked within their key by
    ``dense_number``, which spreads a key holding most of the rows over many tasks."""
    ranked = dense_number(rows, [*order], "_rank", partition_by=[key])
    kept = ranked.where(F.col("_rank") == 1).drop("_rank")
    repeats = ranked.where(F.col("_rank") > 1).drop("_rank")
    return kept, repeats
