"""Rendering values as report and message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_number(c: Column) -> Column:
    """Plain decimal text: no grouping, trailing fractional zeros and a trailing point dropped,
    a 0 before the point, '-' when negative; NULL stays NULL."""
    s = c.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")
    # Outside ANSI mode Spark writes a zero with many decimals as 0E-8.
    return F.when(c == 0, "0").when(s.contains("."), trimmed).otherwise(s)


def text_or_empty(c: Column) -> Column:
    """Text of a value, with NULL as the empty string."""
    return F.coalesce(c.cast("string"), F.lit(""))


def fit(c: Column, width: int) -> Column:
    """Right-pad with blanks, or cut, to exactly ``width`` characters."""
    return F.rpad(c, width, " ")


def pad_left(c: Column, width: int) -> Column:
    """Left-pad with blanks to ``width`` characters, never cutting a longer value."""
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, " "))


def _lakh_digits(int_text: Column) -> Column:
    """Group unsigned integer digits the Indian way: the last three, then pairs (1,23,456)."""
    n = F.length(int_text)
    head = F.substring(int_text, F.lit(1), n - 3)
    tail = F.substring(int_text, -3, 3)
    grouped_head = F.regexp_replace(head, r"(\d)(?=(\d{2})+$)", "$1,")
    return F.when(n <= 3, int_text).otherwise(F.concat(grouped_head, F.lit(","), tail))


def lakh_grouped(c: Column, scale: int) -> Column:
    """Round half away from zero to ``scale`` decimals and write it with Indian digit grouping,
    a 0 before the point below 1 and '-' when negative (1,23,456.50)."""
    r = F.round(c, scale)
    mag = F.abs(r).cast(f"decimal(38,{scale})").cast("string")
    if scale > 0:
        int_part = F.substring_index(mag, ".", 1)
        frac = F.substring_index(mag, ".", -1)
        body = F.concat(_lakh_digits(int_part), F.lit("."), frac)
    else:
        body = _lakh_digits(mag)
    return F.when(r.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(r < 0, F.lit("-")).otherwise(F.lit("")), body)
    )


def day_month_year(c: Column) -> Column:
    """DD-MON-YYYY with the month in English upper case (05-MAR-2024)."""
    return F.upper(F.date_format(c, "dd-MMM-yyyy"))
