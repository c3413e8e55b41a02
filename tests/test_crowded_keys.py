"""Sales where one customer and one product have most of the lines; all rows are made up for the tests."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.joins import crowded_keys, spread_join
from ledgerloom.plans import sales


@pytest.fixture()
def shuffled_joins(spark):
    """Joins that shuffle, as they do where both sides are large."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_of_a_crowded_key_go_to_several_tasks(spark, shuffled_joins):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 9 != 0, F.col("id")).alias("shop"))
    lookup = spark.createDataFrame([(7, "north"), (7, "old north"), (11, "south"), (None, "nowhere")], "shop long, region string")
    crowded = crowded_keys(rows, "shop")
    assert crowded == [7]
    joined = spread_join(rows, lookup, "shop", crowded)
    assert sorted(joined.select("id", "shop", "region").collect()) == sorted(rows.join(lookup, "shop").select("id", "shop", "region").collect())
    # Each adaptive run may merge small partitions, so the plan says by what the rows were dealt.
    assert re.search(r"hashpartitioning\(shop#\d+L, _part#\d+", plan(joined))


def test_sales_fact_counts_every_copy_of_a_busy_customer(spark, shuffled_joins):
    lines = [(n // 3, 1, 5, 2, "1.50", "2024-03-01") for n in range(600)] + [(900, 2, 6, 1, None, None), (901, None, 5, 1, "9.00", None), (902, 3, 5, 1, "9.00", None)]
    t = spark.createDataFrame(lines, "transaction_id long, customer_id long, product_id long, quantity long, total string, day string").select(
        "transaction_id", "customer_id", "product_id", "quantity", F.col("total").cast("decimal(20,2)").alias("transaction_total"), F.col("day").cast("date").alias("transaction_date"))
    c = spark.createDataFrame([(1, "NO"), (1, "NO"), (1, None), (2, "SE")], "customer_id long, country string")
    p = spark.createDataFrame([(5, "ink"), (5, "ink"), (6, None)], "product_id long, category string")
    fact = sales.sales_fact(t, c, p)
    got = {(r.customer_id, r.country, r.category, r.quantity_sold, str(r.total_sales), r.transaction_count) for r in fact.collect()}
    assert got == {(1, "NO", "ink", 4800, "3600.00", 200), (1, None, "ink", 2400, "1800.00", 200), (2, "SE", None, 1, "None", 1)}
    assert "_part" in plan(fact)


def test_transactions_of_a_busy_customer_are_counted_in_several_tasks(spark):
    t = spark.createDataFrame([(n // 3, 1, "2.00", "2024-03-01") for n in range(30)] + [(None, 1, "1.00", "2024-03-02")], "transaction_id long, customer_id long, total string, day string").select(
        "transaction_id", "customer_id", F.col("total").cast("decimal(20,2)").alias("transaction_total"), F.col("day").cast("date").alias("transaction_date"))
    c = spark.createDataFrame([(1, "Ida", None, "NO", None)], "customer_id long, name string, email string, country string, created_at timestamp_ntz")
    summary = sales.customer_summary(c, t)
    row = summary.first()
    assert (row.lifetime_transactions, str(row.lifetime_value), str(row.last_purchase_date)) == (10, "61.00", "2024-03-02")
    assert re.search(r"hashpartitioning\(customer_id#\d+L, transaction_id#\d+L", plan(summary))


def plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()
