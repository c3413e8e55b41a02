"""Gap-free numbering in a sort order, optionally restarting per group.

A global ``row_number()`` window runs in a single task, and ``monotonically_increasing_id``
alone leaves gaps. Here the rows are range-partitioned on the full sort key, so even a group
holding a third of all rows is spread over many tasks. Each task's rows are sorted and tagged
with their partition and position; after a reliable checkpoint fixes that layout, a small
table of counts per (group, partition) gives every partition its starting offset. That table
has at most one row per group and partition, so its size is bounded by the input, and it is
joined back by key rather than broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.context import shared_dir

_PART = "_nb_part"
_MONO = "_nb_mono"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dense_number(
    df: DataFrame,
    order: Sequence[str | Column],
    out_col: str,
    partition_by: Sequence[str] = (),
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = start, start+1, ... following ``order`` within each ``partition_by`` group.

    ``order`` must be a total order inside a group (end it with a unique column) for the
    numbering to be reproducible. Group columns are compared NULL-safely.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c).asc_nulls_last() for c in partition_by] + [_as_col(c) for c in order]
    tagged = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
    ).checkpoint(eager=True)

    counts = tagged.groupBy(*partition_by, _PART).agg(
        F.count(F.lit(1)).alias("_nb_n"), F.min(_MONO).alias("_nb_first")
    )
    before = Window.partitionBy(*partition_by).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *[F.col(c).alias(f"_nb_k_{i}") for i, c in enumerate(partition_by)],
        F.col(_PART).alias("_nb_p"),
        "_nb_first",
        F.coalesce(F.sum("_nb_n").over(before), F.lit(0)).alias("_nb_before"),
    )
    cond = F.col(_PART) == F.col("_nb_p")
    for i, c in enumerate(partition_by):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_nb_k_{i}"))
    numbered = tagged.join(offsets, cond, "inner").withColumn(
        out_col,
        (F.col("_nb_before") + F.col(_MONO) - F.col("_nb_first") + F.lit(start)).cast("bigint"),
    )
    drop = [_PART, _MONO, "_nb_p", "_nb_first", "_nb_before"] + [
        f"_nb_k_{i}" for i in range(len(partition_by))
    ]
    return numbered.drop(*drop)
