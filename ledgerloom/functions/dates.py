"""Date arithmetic on timestamps without zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_before(ts: Column, days: int | Column) -> Column:
    """``ts`` minus whole days, keeping the time of day."""
    n = F.lit(days) if isinstance(days, int) else days
    return ts - F.make_dt_interval(n)
