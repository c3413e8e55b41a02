"""Streams over hand-made arrivals (made up for the test), stopped and restarted between waves."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerloom.streaming.feed_landing import start_feed_landing

T0 = dt.datetime(2024, 3, 1, 9, 0)
MOVES = "seq long, product_id long, movement_type string, quantity long, moved_at timestamp_ntz"


def test_feed_landing_loads_each_file_once(spark, scratch):
    day = os.path.join(scratch, "landing", "products", "2024-03-01")
    os.makedirs(day)

    def put(name, lines):
        with open(os.path.join(day, name), "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))

    def run():
        start_feed_landing(
            spark, f"{scratch}/landing/products/*/*.json", scratch, f"{scratch}/raw", f"{scratch}/ck"
        ).awaitTermination()

    put("a.json", ['{"product_id": 1}', '{"product_id": 2'])
    run()
    put("a.json", ['{"product_id": 1}', '{"product_id": 2'])
    put("b.json", ['{"product_id": 3}'])
    run()
    rows = sorted((r.file_name, r.line_no, r.raw_data) for r in spark.read.parquet(f"{scratch}/raw").collect())
    assert rows == [
        ("landing/products/2024-03-01/a.json", 1, '{"product_id": 1}'),
        ("landing/products/2024-03-01/a.json", 2, '{"product_id": 2'),
        ("landing/products/2024-03-01/b.json", 1, '{"product_id": 3}'),
    ]


def test_daily_sales_survive_a_batch_without_known_customers(spark, scratch):
    from ledgerloom.streaming.daily_sales import daily_sales_table, start_daily_sales_stream

    os.makedirs(f"{scratch}/in")
    customers, products = (spark.createDataFrame([(1,)], f"{k} long") for k in ("customer_id", "product_id"))
    line = '{{"transaction_id": 1, "customer_id": {}, "product_id": 1, "quantity": {}, "unit_price": 2, "transaction_date": "2024-02-{}"}}\n'
    # Made-up waves: a normal day, only an unknown customer, then a late line for the first day.
    for k, (customer, quantity, day) in enumerate([(1, 3, "01"), (9, 1, "02"), (1, 4, "01")]):
        with open(f"{scratch}/in/{k}.json", "w", encoding="utf-8") as f:
            f.write(line.format(customer, quantity, day))
        start_daily_sales_stream(spark, f"{scratch}/in/*.json", scratch, customers, products, f"{scratch}/state", f"{scratch}/ck", T0).awaitTermination()
    rows = daily_sales_table(spark, f"{scratch}/state").collect()
    assert [(r.sales_date, r.daily_total, r.units_sold) for r in rows] == [(dt.date(2024, 2, 1), 14, 7)]


def test_merged_batches_keep_the_days_right(spark, scratch):
    from ledgerloom.streaming import daily_sales

    os.makedirs(f"{scratch}/in")
    customers, products = (spark.createDataFrame([(1,), (2,)], f"{k} long") for k in ("customer_id", "product_id"))
    line = '{{"transaction_id": 1, "customer_id": {}, "product_id": 1, "quantity": {}, "unit_price": 1, "transaction_date": "2024-02-0{}"}}\n'
    for k in range(6):
        # Made-up waves for two days and two customers.
        with open(f"{scratch}/in/{k}.json", "w", encoding="utf-8") as f:
            f.write(line.format(1 + k % 2, 10**k, 1 + k % 3 // 2))
        daily_sales.start_daily_sales_stream(
            spark, f"{scratch}/in/*.json", scratch, customers, products, f"{scratch}/state", f"{scratch}/ck", T0, merge_every=2).awaitTermination()
    days = lambda: [(r.sales_date.day, r.units_sold, r.unique_customers) for r in daily_sales.daily_sales_table(spark, f"{scratch}/state").collect()]
    assert days() == [(2, 100100, 2), (1, 11011, 2)]
    # Repeating the merge before the last batch, as a replay does, changes nothing.
    before = sorted(map(tuple, daily_sales._stored(spark, f"{scratch}/state", 5).groupBy("sales_date").sum("units").collect()))
    daily_sales._merge(spark, f"{scratch}/state", 4)
    assert sorted(map(tuple, daily_sales._stored(spark, f"{scratch}/state", 5).groupBy("sales_date").sum("units").collect())) == before


def test_landed_lines_stay_exact(spark, scratch):
    from ledgerloom.streaming.files import file_lines

    # Made-up file with a blank last line and Windows line ends; its name holds a plus sign.
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a+b c.json", "w", encoding="utf-8", newline="") as f:
        f.write("one\r\n\n\n")
    got = file_lines(spark, f"{scratch}/in/*.json", scratch).orderBy("line_no").collect()
    assert [(r.file_name, r.raw_data) for r in got] == [("in/a+b c.json", "one\r"), ("in/a+b c.json", ""), ("in/a+b c.json", "")]


def test_ids_and_prices_are_typed_strictly(spark):
    from ledgerloom.plans.sales import staged_transactions

    # Made-up feed lines: ids that are no integers, a price that is no number, a total beyond its column.
    lines = ['{"transaction_id": 12.7, "customer_id": true, "product_id": "8", "unit_price": true}',
             '{"transaction_id": 5, "quantity": 10000000000000, "unit_price": 9999999.99}']
    df = spark.createDataFrame([("f", i, raw) for i, raw in enumerate(lines)], "file_name string, line_no long, raw_data string")
    got = staged_transactions(df, T0).orderBy("line_no").collect()
    assert [(r.transaction_id, r.customer_id, r.product_id, r.unit_price) for r in got][0] == (None, None, 8, None)
    assert (got[1].transaction_id, got[1].transaction_total) == (5, None)


def test_many_files_are_listed_in_few_tasks(spark, scratch):
    from ledgerloom.streaming.files import LISTING_TASKS

    os.makedirs(f"{scratch}/in")
    for k in range(60):
        with open(f"{scratch}/in/{k}.json", "w", encoding="utf-8") as f:
            f.write('{"product_id": 1}\n')
    stream = start_feed_landing(spark, f"{scratch}/in/*.json", scratch, f"{scratch}/raw", f"{scratch}/ck")
    stream.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(stream.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert spark.read.parquet(f"{scratch}/raw").count() == 60
    assert stages and max(s.numTasks for s in stages if s) <= LISTING_TASKS * spark.sparkContext.defaultParallelism


def test_days_are_written_in_parallel(spark):
    from ledgerloom.streaming.daily_sales import _by_day

    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        days = spark.range(400).select(F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("sales_date")).groupBy("sales_date").count()
        assert _by_day(days).select(F.spark_partition_id()).distinct().count() > 16
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
