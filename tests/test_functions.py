import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerloom.functions.json_fields import is_object_line, json_id, json_rounded, json_text, json_timestamp, wrapped
from ledgerloom.functions.numbers import rounded_ratio
from ledgerloom.functions.rules import exam_grade, payroll_tax, register_sql_functions, stock_status, value_segment
from ledgerloom.functions.text import day_month_year, lakh_grouped, plain_number


def test_object_lines_are_strict(spark):
    cases = [
        ('{"a": 1}', True),
        (' {"a": {"b": [1, 2]}, "A": "x"} ', True),
        ('{"a": 1} tail', False),
        ('{"a": 1}{"b": 2}', False),
        ('{"a": 1}}', False),
        ('{"a": 1}]', False),
        ('{"a": 1}, "z": 2', False),
        ('{"a": 1}, "~": 0', False),
        ('{"a": ', False),
        ("[1, 2]", False),
        ("5", False),
        ("null", False),
        ("", False),
    ]
    df = spark.createDataFrame(cases, "raw string, want boolean")
    got = df.select("want", is_object_line(F.col("raw"), wrapped(F.col("raw"))).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_field_typing(spark):
    # Made-up feed lines for the test.
    raw = (
        '{"customer_id": "12", "Customer_ID": 9, "quantity": 2.5, "unit_price": "0.125", '
        '"neg": -2.5, "name": "  Ann ", "created_at": "2024-03-01T10:00:00.5", "bad_ts": "2024-3-1 10:00:00"}'
    )
    df = spark.createDataFrame([(raw,)], "raw string").select(wrapped(F.col("raw")).alias("p"))
    r = df.select(
        json_id(F.col("p"), "customer_id").alias("id"),
        json_id(F.col("p"), "missing").alias("missing"),
        json_rounded(F.col("p"), "quantity", 0).alias("q"),
        json_rounded(F.col("p"), "unit_price", 2).alias("price"),
        json_rounded(F.col("p"), "neg", 0).alias("neg"),
        json_text(F.col("p"), "name").alias("name"),
        json_timestamp(F.col("p"), "created_at").alias("ts"),
        json_timestamp(F.col("p"), "bad_ts").alias("bad"),
    ).first()
    assert r.id == 12 and r.missing is None
    assert r.q == 3 and r.neg == -3
    assert r.price == Decimal("0.13")
    assert r.name == "  Ann "
    assert r.ts == dt.datetime(2024, 3, 1, 10, 0, 0, 500000)
    assert r.bad is None


def test_rounded_ratio_matches_exact_arithmetic(spark):
    cases = [(Decimal("15000.00"), 2), (Decimal("0.05"), 10), (Decimal("-0.05"), 10), (Decimal("1.00"), 3),
             (Decimal("49999.00"), 10_000_000), (Decimal("10.00"), 0), (None, 3)]
    df = spark.createDataFrame(cases, "n decimal(38,2), d long")
    got = df.select(rounded_ratio(F.col("n"), F.col("d")).alias("r")).collect()
    for (n, d), row in zip(cases, got):
        if n is None or d == 0:
            assert row.r is None
        else:
            q = (n / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert row.r == q


def test_text_rendering(spark):
    df = spark.createDataFrame(
        [(Decimal("123456.5"), Decimal("0.50")), (Decimal("-1234567.49"), Decimal("85.00")), (Decimal("999"), Decimal("-0.5"))],
        "a decimal(20,8), m decimal(10,2)",
    )
    r = df.select(lakh_grouped(F.col("a"), 0).alias("w"), lakh_grouped(F.col("a"), 2).alias("c"),
                  plain_number(F.col("m")).alias("p")).collect()
    assert [x.w for x in r] == ["1,23,457", "-12,34,567", "999"]
    assert [x.c for x in r] == ["1,23,456.50", "-12,34,567.49", "999.00"]
    assert [x.p for x in r] == ["0.5", "85", "-0.5"]
    d = spark.createDataFrame([(dt.datetime(2024, 3, 5, 10, 0),)], "t timestamp_ntz").select(day_month_year(F.col("t"))).first()[0]
    assert d == "05-MAR-2024"


def test_business_rules(spark):
    df = spark.createDataFrame(
        [(Decimal("50000.00"),), (Decimal("50000.01"),), (None,)], "b decimal(10,2)"
    )
    taxes = [r[0] for r in df.select(payroll_tax(F.col("b"))).collect()]
    assert taxes == [Decimal("5000.00000000"), Decimal("10000.00200000"), None]
    grades = spark.createDataFrame(
        [(Decimal("45"), Decimal("50")), (Decimal("39.99"), Decimal("100")), (Decimal("90"), Decimal("100")),
         (None, Decimal("100")), (Decimal("10"), None), (Decimal("80"), Decimal("100"))],
        "m decimal(10,2), x decimal(10,2)",
    ).select(exam_grade(F.col("m"), F.col("x"))).collect()
    assert [g[0] for g in grades] == ["A+", "F", "A+", "F", "F", "A"]
    st = spark.createDataFrame([(20,), (21,), (None,)], "q long").select(stock_status(F.col("q"))).collect()
    assert [s[0] for s in st] == ["Low Stock", "In Stock", "In Stock"]
    seg = spark.createDataFrame(
        [(Decimal("10000"),), (Decimal("9999.99"),), (Decimal("5000"),), (Decimal("1000"),), (Decimal("999.99"),), (None,)],
        "v decimal(38,2)",
    ).select(value_segment(F.col("v"))).collect()
    assert [s[0] for s in seg] == ["VIP", "Gold", "Gold", "Silver", "Bronze", "Bronze"]


def test_sql_functions(spark):
    register_sql_functions(spark)
    r = spark.sql(
        "SELECT payroll_tax(50000.01) AS t, stock_status(20) AS s, exam_grade(45, 50) AS g"
    ).first()
    assert r.t == Decimal("10000.00200000") and r.s == "Low Stock" and r.g == "A+"


def test_days_before_keeps_time(spark):
    from ledgerloom.functions.dates import days_before

    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 10, 0, 7),)], "t timestamp_ntz")
    assert df.select(days_before(F.col("t"), 300)).first()[0] == dt.datetime(2023, 5, 10, 10, 0, 7)
