"""Business rules as Column expressions, so Catalyst sees and compiles them.

The same rules are available to SQL users through ``register_sql_functions``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

AMOUNT = "decimal(20,8)"
MONEY = "decimal(10,2)"

# Income tax: a single cliff. Up to and including this basic salary the whole salary is taxed
# at the low rate, above it the whole salary at the high rate.
TAX_CLIFF = Decimal("50000")
TAX_LOW_RATE = Decimal("0.10")
TAX_HIGH_RATE = Decimal("0.20")

# Stock: at or below this quantity a product is 'Low Stock'; alerts fire strictly below
# LOW_STOCK_ALERT_BELOW.
LOW_STOCK_AT_MOST = 20
LOW_STOCK_ALERT_BELOW = 20

# Grade bands: (lowest percentage, grade), first match wins, anything lower is 'F'.
GRADE_BANDS = [(90, "A+"), (80, "A"), (70, "B"), (60, "C"), (50, "D"), (40, "E")]

# Customer value segments: (lowest lifetime value, segment), first match wins, else 'Bronze'.
SEGMENT_BANDS = [(10000, "VIP"), (5000, "Gold"), (1000, "Silver")]


def payroll_tax(basic: Column) -> Column:
    """Tax on a basic salary: 10% of the whole up to 50000 inclusive, else 20% of the whole."""
    return (
        F.when(basic <= F.lit(TAX_CLIFF), basic * F.lit(TAX_LOW_RATE))
        .when(basic.isNotNull(), basic * F.lit(TAX_HIGH_RATE))
        .cast(AMOUNT)
    )


def house_rent_allowance(basic: Column, pct: Column) -> Column:
    """basic * pct / 100, exact."""
    return (basic * pct * F.lit(Decimal("0.01"))).cast(AMOUNT)


def net_salary(basic: Column, hra: Column, bonus: Column, tax: Column) -> Column:
    """basic + hra + bonus - tax; NULL when any part is NULL."""
    return (basic.cast(AMOUNT) + hra + bonus.cast(AMOUNT) - tax).cast(AMOUNT)


def stock_status(quantity: Column) -> Column:
    """'Low Stock' at 20 or less, else 'In Stock' (NULL included)."""
    return F.when(quantity <= LOW_STOCK_AT_MOST, F.lit("Low Stock")).otherwise(F.lit("In Stock"))


def exam_grade(marks: Column, max_marks: Column) -> Column:
    """Grade of marks / max_marks * 100 by inclusive bands, compared exactly by
    cross-multiplying; NULL marks or maximum (or a zero maximum) give 'F'."""
    scaled = marks * F.lit(100)
    expr = None
    for pct, grade in GRADE_BANDS:
        limit = max_marks * F.lit(pct)
        reached = F.when(max_marks > 0, scaled >= limit).when(max_marks < 0, scaled <= limit)
        expr = F.when(reached, F.lit(grade)) if expr is None else expr.when(reached, F.lit(grade))
    return expr.otherwise(F.lit("F"))


def value_segment(lifetime_value: Column) -> Column:
    """'VIP' from 10000, 'Gold' from 5000, 'Silver' from 1000, else (NULL too) 'Bronze'."""
    expr = None
    for low, name in SEGMENT_BANDS:
        hit = lifetime_value >= F.lit(low)
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return expr.otherwise(F.lit("Bronze"))


def register_sql_functions(spark: SparkSession) -> None:
    """Make the tax, stock-status and grade rules callable from SQL as temporary functions."""
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION payroll_tax(basic DECIMAL(10,2))
        RETURNS DECIMAL(20,8)
        RETURN CAST(CASE WHEN basic <= {TAX_CLIFF} THEN basic * {TAX_LOW_RATE}
                         WHEN basic IS NOT NULL THEN basic * {TAX_HIGH_RATE} END AS DECIMAL(20,8))"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION stock_status(quantity BIGINT)
        RETURNS STRING
        RETURN CASE WHEN quantity <= {LOW_STOCK_AT_MOST} THEN 'Low Stock' ELSE 'In Stock' END"""
    )
    bands = " ".join(
        f"WHEN (max_marks > 0 AND marks * 100 >= max_marks * {p}) "
        f"OR (max_marks < 0 AND marks * 100 <= max_marks * {p}) THEN '{g}'"
        for p, g in GRADE_BANDS
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION exam_grade(marks DECIMAL(10,2), max_marks DECIMAL(10,2))
        RETURNS STRING
        RETURN CASE {bands} ELSE 'F' END"""
    )
