"""Keyed running scans that stay parallel when one key holds most of the rows.

A window partitioned by key sends every row of a key to one task. These scans first count the
rows per key (aggregated map-side). A key holding more than 1/chunks of all rows is hot; there
can be at most ``chunks`` such keys, so their list is small by construction and is broadcast.
Rows of ordinary keys take a plain per-key window. Rows of hot keys are cut into ranges of the
order column (chunks, from approximate quantiles); the window runs per (key, chunk), and each
chunk's summary is carried into the later chunks of its key through a small per-(key, chunk)
table. The result is exact: only the chunk boundaries are approximate. Keys must not be NULL.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ORD = "_sc_ord"
_AT = "_sc_at"
_CHUNK = "_sc_chunk"


class HotKeys(NamedTuple):
    """The keys that hold more than 1/chunks of all rows, and where their rows are cut."""

    keys: list
    cuts: list[float]


def hot_keys(df: DataFrame, key: str, order: str | Column, chunks: int | None = None) -> HotKeys:
    """Count the rows per key once, for all scans over rows like these."""
    n = chunks or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Doubles only say where a chunk ends; large integers that look equal stay in one chunk.
    d = df.select(key, (F.col(order) if isinstance(order, str) else order).cast("double").alias(_AT))
    per_key = d.groupBy(key).agg(F.count(F.lit(1)).alias("_sc_n"))
    total = per_key.agg(F.sum("_sc_n")).first()[0] or 0
    keys = [r[0] for r in per_key.where(F.col("_sc_n") > total / n).select(key).collect()]
    if not keys:
        return HotKeys([], [])
    probs = [i / n for i in range(1, n)]
    return HotKeys(keys, sorted(set(d.where(F.col(key).isin(keys)).approxQuantile(_AT, probs, 1.0 / (4 * n)))))


def _split_hot(df: DataFrame, key: str, order: Column, chunks: int | None, hot: HotKeys | None = None) -> tuple[DataFrame, DataFrame | None]:
    """(rows of ordinary keys, rows of hot keys with a chunk column, or None if no key is hot)."""
    d = df.withColumn(_ORD, order)
    keys, cuts = hot_keys(df, key, order, chunks) if hot is None else hot
    if not keys:
        return d, None
    names = df.sparkSession.createDataFrame([(k,) for k in keys], d.select(key).schema).withColumn("_sc_hot", F.lit(True))
    flagged = d.join(F.broadcast(names), key, "left")
    cold = flagged.where(F.col("_sc_hot").isNull()).drop("_sc_hot")
    hot_rows = flagged.where(F.col("_sc_hot").isNotNull()).drop("_sc_hot")
    if not cuts:
        return cold, hot_rows.withColumn(_CHUNK, F.lit(0))
    splits = [float("-inf"), *cuts, float("inf")]
    cut = Bucketizer(splits=splits, inputCol=_AT, outputCol=_CHUNK, handleInvalid="keep")
    hot_rows = cut.transform(hot_rows.withColumn(_AT, F.col(_ORD).cast("double"))).drop(_AT)
    return cold, hot_rows.withColumn(_CHUNK, F.col(_CHUNK).cast("int"))


def running_sum(
    df: DataFrame,
    key: str,
    order: str | Column,
    value: str | Column,
    sum_col: str,
    nulls_col: str,
    chunks: int | None = None,
    lowest_col: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Per ``key`` in ``order`` (ascending, unique within a key): the sum of non-NULL ``value``
    over this and all earlier rows, and how many of those rows had a NULL ``value``. With
    ``lowest_col`` also the lowest such sum of any earlier row, NULL in the first one."""
    order_c = F.col(order) if isinstance(order, str) else order
    v = F.col(value) if isinstance(value, str) else value
    cold, hot_rows = _split_hot(df.withColumn("_sc_v", v), key, order_c, chunks, hot)
    vz = F.coalesce(F.col("_sc_v"), F.lit(0))
    vn = F.col("_sc_v").isNull().cast("long")
    drop = ["_sc_v", _ORD, _CHUNK]

    whole = Window.partitionBy(key).orderBy(_ORD)
    so_far, earlier = (whole.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    out = cold.withColumns({sum_col: F.sum(vz).over(so_far), nulls_col: F.sum(vn).over(so_far).cast("bigint")})
    if lowest_col:
        out = out.withColumn(lowest_col, F.min(sum_col).over(earlier))
    if hot_rows is None:
        return out.drop(*drop)

    chunk = Window.partitionBy(key, _CHUNK).orderBy(_ORD)
    so_far, earlier = (chunk.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    h = hot_rows.withColumn("_sc_s", F.sum(vz).over(so_far)).withColumn("_sc_n", F.sum(vn).over(so_far))
    totals = [F.sum(vz).alias("_sc_ts"), F.sum(vn).alias("_sc_tn")]
    summarised = hot_rows
    if lowest_col:
        h = h.withColumn("_sc_l", F.min("_sc_s").over(earlier))
        summarised, totals = h, [*totals, F.min("_sc_s").alias("_sc_tl")]
    prev = Window.partitionBy(key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summarised.groupBy(key, _CHUNK).agg(*totals).withColumns({
        "_sc_cs": F.coalesce(F.sum("_sc_ts").over(prev), F.lit(0)), "_sc_cn": F.coalesce(F.sum("_sc_tn").over(prev), F.lit(0))})
    if lowest_col:
        carry = carry.withColumn("_sc_tl", F.col("_sc_cs") + F.col("_sc_tl")).withColumn("_sc_cl", F.min("_sc_tl").over(prev))
    carry = carry.drop("_sc_ts", "_sc_tn", "_sc_tl")
    h = h.join(carry, [key, _CHUNK], "inner").withColumns(
        {
            sum_col: F.col("_sc_s") + F.col("_sc_cs"),
            nulls_col: (F.col("_sc_n") + F.col("_sc_cn")).cast("bigint"),
        }
    )
    if lowest_col:
        h = h.withColumn(lowest_col, F.least("_sc_cl", F.col("_sc_cs") + F.col("_sc_l")))
    h = h.drop("_sc_s", "_sc_n", "_sc_l", "_sc_cs", "_sc_cn", "_sc_cl")
    return out.drop(*drop).unionByName(h.drop(*drop))


def running_last(
    df: DataFrame,
    key: str,
    order: str | Column,
    value: str | Column,
    out_col: str,
    inclusive: bool = False,
    descending: bool = False,
    chunks: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Per ``key``: the last non-NULL ``value`` among earlier rows in ``order`` (and this row
    when ``inclusive``). With ``descending`` the scan runs from the highest order value down,
    so it finds the next later value instead; ``hot`` must then come from the negated order. Wrap a
    value in a struct to carry NULL payloads.
    """
    order_c = F.col(order) if isinstance(order, str) else order
    if descending:
        order_c = -order_c
    v = F.col(value) if isinstance(value, str) else value
    cold, hot_rows = _split_hot(df.withColumn("_sc_v", v), key, order_c, chunks, hot)
    end = 0 if inclusive else -1
    drop = ["_sc_v", _ORD, _CHUNK]

    whole = Window.partitionBy(key).orderBy(_ORD).rowsBetween(Window.unboundedPreceding, end)
    out = cold.withColumn(out_col, F.last("_sc_v", ignorenulls=True).over(whole))
    if hot_rows is None:
        return out.drop(*drop)

    w = Window.partitionBy(key, _CHUNK).orderBy(_ORD).rowsBetween(Window.unboundedPreceding, end)
    h = hot_rows.withColumn("_sc_local", F.last("_sc_v", ignorenulls=True).over(w))
    totals = hot_rows.groupBy(key, _CHUNK).agg(
        F.max_by("_sc_v", F.when(F.col("_sc_v").isNotNull(), F.col(_ORD))).alias("_sc_t")
    )
    prev = Window.partitionBy(key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(key, _CHUNK, F.last("_sc_t", ignorenulls=True).over(prev).alias("_sc_c"))
    h = h.join(carry, [key, _CHUNK], "inner").withColumn(out_col, F.coalesce("_sc_local", "_sc_c"))
    return out.drop(*drop).unionByName(h.drop(*drop, "_sc_local", "_sc_c"))


def neighbours(
    df: DataFrame,
    key: str,
    order: str | Column,
    value: str | Column,
    prev_col: str,
    next_col: str,
    chunks: int | None = None,
) -> DataFrame:
    """Per ``key`` in ``order``: the last non-NULL ``value`` among earlier rows (``prev_col``)
    and the first non-NULL ``value`` among later rows (``next_col``), in one pass with one
    hot-key split. Wrap a value in a struct to carry NULL payloads."""
    order_c = F.col(order) if isinstance(order, str) else order
    v = F.col(value) if isinstance(value, str) else value
    cold, hot = _split_hot(df.withColumn("_sc_v", v), key, order_c, chunks)
    drop = ["_sc_v", _ORD, _CHUNK]

    w = Window.partitionBy(key).orderBy(_ORD)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    out = cold.withColumns(
        {
            prev_col: F.last("_sc_v", ignorenulls=True).over(before),
            next_col: F.first("_sc_v", ignorenulls=True).over(after),
        }
    )
    if hot is None:
        return out.drop(*drop)

    wc = Window.partitionBy(key, _CHUNK).orderBy(_ORD)
    h = hot.withColumns(
        {
            "_sc_lp": F.last("_sc_v", ignorenulls=True).over(wc.rowsBetween(Window.unboundedPreceding, -1)),
            "_sc_ln": F.first("_sc_v", ignorenulls=True).over(wc.rowsBetween(1, Window.unboundedFollowing)),
        }
    )
    present = F.when(F.col("_sc_v").isNotNull(), F.col(_ORD))
    totals = hot.groupBy(key, _CHUNK).agg(
        F.max_by("_sc_v", present).alias("_sc_tl"), F.min_by("_sc_v", present).alias("_sc_tf")
    )
    by_chunk = Window.partitionBy(key).orderBy(_CHUNK)
    carry = totals.select(
        key,
        _CHUNK,
        F.last("_sc_tl", ignorenulls=True).over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_sc_cp"),
        F.first("_sc_tf", ignorenulls=True).over(by_chunk.rowsBetween(1, Window.unboundedFollowing)).alias("_sc_cn"),
    )
    h = h.join(carry, [key, _CHUNK], "inner").withColumns(
        {prev_col: F.coalesce("_sc_lp", "_sc_cp"), next_col: F.coalesce("_sc_ln", "_sc_cn")}
    )
    return out.drop(*drop).unionByName(h.drop(*drop, "_sc_lp", "_sc_ln", "_sc_cp", "_sc_cn"))
