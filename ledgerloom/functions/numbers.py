"""Exact decimal helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den rounded half away from zero to ``scale`` decimals, computed exactly in
    integer units (a decimal division would round once at its own scale first). NULL when
    ``den`` is 0 or NULL or ``num`` is NULL."""
    unit = 10**scale
    units = (num * F.lit(unit)).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    n2 = F.abs(units) * 2 + d
    m = d * 2
    q = ((n2 - n2 % m) / m).cast("decimal(38,0)")
    signed = F.when(units < 0, -q).otherwise(q)
    return F.when(d != 0, (signed.cast("decimal(38,0)") / F.lit(unit)).cast(f"decimal(38,{scale})"))
