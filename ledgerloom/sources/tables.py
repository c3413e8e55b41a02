"""Access to the landed tables.

Every table lives as ``<root>/<name>.parquet``. Reads go through ``spark.read.parquet`` so that
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table by name."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the stored table, which cuts the lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that earlier runs left at ``path``, or None before the first one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def next_id(spark: SparkSession, path: str, id_col: str) -> int:
    """The first id that the table at ``path`` has not used."""
    table = stored_table(spark, path)
    return 1 if table is None else (table.agg(F.max(id_col)).first()[0] or 0) + 1


def append_numbered(spark: SparkSession, path: str, id_col: str, rows_from: Callable[[int], DataFrame]) -> DataFrame:
    """Append ``rows_from(first id)`` and return the rows of this run as stored.

    Ids go on where the stored ones end, so one run at a time may append to a table.
    """
    first = next_id(spark, path, id_col)
    return write_table(rows_from(first), path, mode="append").where(F.col(id_col) >= first)


def store(df: DataFrame, folder: str, table: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as ``<folder>/<table>`` and return the stored rows."""
    return write_table(df, f"{folder.rstrip('/')}/{table}", mode=mode)
