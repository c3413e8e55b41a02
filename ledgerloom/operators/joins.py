"""Joins with a lookup table where a few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in this many rows is crowded, so there are fewer crowded keys than this.
CROWDED = 200
#: Parts that the rows of each crowded key are dealt over.
PARTS = 32


def crowded_keys(rows: DataFrame, key: str) -> list:
    """The keys that hold a large share of the rows; ``rows`` should be a stored table."""
    often = rows.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") * CROWDED > rows.count())
    return [r[0] for r in often.collect()]


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, crowded: list) -> DataFrame:
    """The inner join of ``rows`` and ``lookup`` on ``key``, with the rows of crowded keys dealt over
    several tasks. Only the lookup rows of those keys are copied, one copy for each part."""
    if not crowded:
        return rows.join(lookup, key)
    is_crowded = F.col(key).isin(crowded)
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)).cast("int")
    dealt = rows.withColumn("_part", F.when(is_crowded, part).otherwise(0))
    parts = F.when(is_crowded, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(lookup.withColumn("_part", F.explode(parts)), [key, "_part"]).drop("_part")
