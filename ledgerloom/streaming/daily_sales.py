"""Daily sales kept current while transaction files stream in.

Per micro-batch, the new lines are staged and joined to the staged customers and products (as
the fact would join them), then reduced to one contribution row per (sales_date, customer_id).
Contributions are stored per batch id and partitioned by date; the daily rows of exactly the
dates a batch touched are then recomputed from all contributions of those dates and replace
only those date partitions. A late line therefore changes its own day and no other, and a
replayed batch overwrites its own contribution instead of adding it twice.

Only the latest batch can be replayed. From time to time all batches before it are therefore merged
into one table, so the number of files that a refresh reads stays bounded. Merged batches and older
merged tables are no longer read; they can be deleted by the storage's own retention rules.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.numbers import rounded_ratio
from ledgerloom.plans.sales import TOTAL, staged_transactions
from ledgerloom.sources.tables import stored_table, write_table
from ledgerloom.streaming.files import file_lines_stream


CONTRIBUTIONS = "customer_id bigint, total decimal(38,2), n_total bigint, units bigint, n_units bigint, sales_date date"
#: Batches after which the contributions before them are merged.
MERGE_EVERY = 50


def _stored(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """All contributions up to a batch: the last merged table before it, and every batch since.
    The schema is given, as a batch without matching lines stores no file."""
    merged = stored_table(spark, f"{state_dir}/merges")
    since = 0 if merged is None else merged.where(F.col("before_batch") <= batch_id).agg(F.max("before_batch")).first()[0] or 0
    folders = [f"contrib/batch={k}" for k in range(since, batch_id + 1)] + ([f"merged/{since}"] if since else [])
    return reduce(DataFrame.unionByName, [spark.read.schema(CONTRIBUTIONS).parquet(f"{state_dir}/{folder}") for folder in folders])


def _totals(contributions: DataFrame) -> DataFrame:
    """One contribution per day and customer."""
    return contributions.groupBy("sales_date", "customer_id").agg(
        F.sum("total").cast("decimal(38,2)").alias("total"), F.sum("n_total").alias("n_total"), F.sum("units").alias("units"), F.sum("n_units").alias("n_units"))


def _merge(spark: SparkSession, state_dir: str, batch_id: int) -> None:
    """Merge all batches before this one. The merged table counts once its line in ``merges`` stands."""
    _by_day(_totals(_stored(spark, state_dir, batch_id - 1))).write.mode("overwrite").partitionBy("sales_date").parquet(f"{state_dir}/merged/{batch_id}")
    write_table(spark.createDataFrame([(batch_id,)], "before_batch bigint"), f"{state_dir}/merges/at={batch_id}")


def _contributions(batch: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    t = batch.select("customer_id", "product_id", "quantity", "transaction_total", "transaction_date")
    j = t.join(customers.select("customer_id"), "customer_id").join(products.select("product_id"), "product_id")
    return j.groupBy(F.col("transaction_date").alias("sales_date"), "customer_id").agg(
        F.sum("transaction_total").cast("decimal(38,2)").alias("total"),
        F.count("transaction_total").alias("n_total"),
        F.sum("quantity").alias("units"),
        F.count("quantity").alias("n_units"),
    )


def _by_day(df: DataFrame) -> DataFrame:
    """One task per group of days, several per core, so each day gets one file per write and
    the files are written in parallel. Rows that are grouped by day already would stay in the few
    tasks that did so if they were dealt by the day itself and not by its hash."""
    spark = df.sparkSession
    n = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, F.xxhash64("sales_date"))


def _refresh_days(spark: SparkSession, state_dir: str, touched: DataFrame, batch_id: int) -> None:
    # A batch touches few calendar days; naming them lets the scan skip all other partitions.
    days = [r["sales_date"] for r in touched.select("sales_date").distinct().collect()]
    on_days = F.col("sales_date").isin([d for d in days if d is not None])
    mine = _stored(spark, state_dir, batch_id).where(on_days | F.col("sales_date").isNull() if None in days else on_days)
    daily = _totals(mine).groupBy("sales_date").agg(
        F.when(F.sum("n_total") > 0, F.sum("total")).cast(TOTAL).alias("daily_total"),
        F.count(F.lit(1)).alias("unique_customers"),
        F.when(F.sum("n_units") > 0, F.sum("units")).cast("bigint").alias("units_sold"),
    )
    (
        _by_day(daily).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sales_date")
        .parquet(f"{state_dir}/daily")
    )


def start_daily_sales_stream(
    spark: SparkSession,
    pattern: str,
    name_root: str,
    customers: DataFrame,
    products: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    as_of: _dt.datetime,
    available_now: bool = True,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Start maintaining ``<state_dir>/daily`` from transaction files matching ``pattern``."""
    staged = staged_transactions(file_lines_stream(spark, pattern, name_root), as_of)

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % merge_every == 0:
            _merge(spark, state_dir, batch_id)
        contrib = _contributions(batch, customers, products)
        _by_day(contrib).write.mode("overwrite").partitionBy("sales_date").parquet(
            f"{state_dir}/contrib/batch={batch_id}"
        )
        own = spark.read.schema(CONTRIBUTIONS).parquet(f"{state_dir}/contrib/batch={batch_id}")
        if not own.isEmpty():
            _refresh_days(spark, state_dir, own, batch_id)

    writer = staged.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_sales_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained daily sales, newest day first."""
    d = spark.read.parquet(f"{state_dir}/daily")
    return d.select(
        F.col("sales_date").cast("date").alias("sales_date"),
        "daily_total",
        "unique_customers",
        "units_sold",
        rounded_ratio(F.col("daily_total"), F.col("unique_customers")).alias("avg_order_value"),
    ).orderBy(F.col("sales_date").desc_nulls_first())
