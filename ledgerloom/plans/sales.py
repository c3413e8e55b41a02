"""Sales star schema: JSON feeds -> raw -> staging -> production fact and customer summary,
with daily, product and customer-segment views and a load audit.

Each builder is a pure DataFrame function. The jobs at the bottom read the landed tables from a
root folder and are what a scheduler runs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerloom.context import resolve_as_of, run_dir
from ledgerloom.functions.json_fields import (
    json_date,
    json_id,
    json_rounded,
    json_text,
    json_timestamp,
)
from ledgerloom.functions.numbers import rounded_ratio
from ledgerloom.functions.rules import value_segment
from ledgerloom.operators.joins import crowded_keys, spread_join
from ledgerloom.sources.feeds import FEEDS, LINE_COLUMNS, all_feed_lines, feed_lines, malformed, with_parsed
from ledgerloom.sources.tables import store, write_table

TOTAL = "decimal(38,2)"


def _typed_lines(lines: DataFrame, fields: dict, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """(*keep, *fields) for every well-formed line.

    The line is parsed once into ``_probe``; the well-formedness test and every field read use
    that value inside one generator, which yields the typed row or nothing. (A filter would be
    pushed below the parse by the optimizer and parse each line again.)
    """
    parsed = with_parsed(lines)
    p = F.col("_probe")
    row = F.struct(*[fn(p).alias(name) for name, fn in fields.items()])
    return parsed.select(*keep, F.inline(F.when(F.col("_well_formed"), F.array(row))))


# ---------------------------------------------------------------- staging


def json_quantity(probe: Column, key: str) -> Column:
    """A number of units, rounded to a whole one."""
    return json_rounded(probe, key, 0).try_cast("bigint")


def json_price(probe: Column, key: str) -> Column:
    """A price with two decimals; NULL from a hundred million on."""
    return json_rounded(probe, key, 2).try_cast("decimal(10,2)")


def line_total(quantity: Column, unit_price: Column) -> Column:
    return (quantity.cast("decimal(20,0)") * unit_price).try_cast("decimal(20,2)")


#: How each feed's typed keys are read. Other keys are plain text.
TYPED_KEYS = {
    "customers": {"customer_id": json_id, "created_at": json_timestamp},
    "transactions": {
        "transaction_id": json_id, "customer_id": json_id, "product_id": json_id,
        "quantity": json_quantity, "unit_price": json_price, "transaction_date": json_date,
    },
    "products": {"product_id": json_id, "unit_price": json_price, "supplier_id": json_id},
}


def untyped_values(lines: DataFrame, feed: str) -> DataFrame:
    """Values of well-formed lines that staging turns into NULL because they do not fit their type."""
    p = F.col("_probe")

    def entry(failed: Column, key: str, value: Column) -> Column:
        return F.when(failed, F.struct(F.lit(key).alias("key_name"), value.cast("string").alias("value")))

    found = [entry(json_text(p, k).isNotNull() & read(p, k).isNull(), k, json_text(p, k)) for k, read in TYPED_KEYS[feed].items()]
    if feed == "transactions":
        quantity, price = json_quantity(p, "quantity"), json_price(p, "unit_price")
        overflow = quantity.isNotNull() & price.isNotNull() & line_total(quantity, price).isNull()
        found.append(entry(overflow, "transaction_total", F.lit(None)))
    rows = F.filter(F.array(*found), lambda r: r.isNotNull())
    return with_parsed(lines).select(F.lit(feed).alias("feed"), "file_name", "line_no", F.inline(F.when(F.col("_well_formed"), rows)))


def staged_customers(lines: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Typed customers, one row per well-formed line, repeats kept."""
    typed = _typed_lines(lines, {
        "customer_id": lambda p: json_id(p, "customer_id"),
        "name": lambda p: json_text(p, "name"),
        "email": lambda p: json_text(p, "email"),
        "country": lambda p: json_text(p, "country"),
        "created_at": lambda p: json_timestamp(p, "created_at"),
    })
    return typed.withColumn("loaded_at", F.lit(as_of).cast("timestamp_ntz"))


def typed_transactions(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed transaction lines; the line total is the line's own quantity times its price."""
    typed = _typed_lines(lines, {
        "transaction_id": lambda p: json_id(p, "transaction_id"),
        "customer_id": lambda p: json_id(p, "customer_id"),
        "product_id": lambda p: json_id(p, "product_id"),
        "quantity": lambda p: json_quantity(p, "quantity"),
        "unit_price": lambda p: json_price(p, "unit_price"),
        "transaction_date": lambda p: json_date(p, "transaction_date"),
    }, keep)
    return typed.select(
        *keep, "transaction_id", "customer_id", "product_id", "quantity", "unit_price",
        line_total(F.col("quantity"), F.col("unit_price")).alias("transaction_total"), "transaction_date",
    )


def staged_transactions(lines: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Typed transaction lines, stamped with the load time."""
    return typed_transactions(lines).withColumn("loaded_at", F.lit(as_of).cast("timestamp_ntz"))


def staged_products(lines: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Typed products, one row per well-formed line; a product listed twice gives two rows."""
    typed = _typed_lines(lines, {
        "product_id": lambda p: json_id(p, "product_id"),
        "product_name": lambda p: json_text(p, "product_name"),
        "category": lambda p: json_text(p, "category"),
        "unit_price": lambda p: json_price(p, "unit_price"),
        "supplier_id": lambda p: json_id(p, "supplier_id"),
    })
    return typed.withColumn("loaded_at", F.lit(as_of).cast("timestamp_ntz"))


def staging_checks(customers: DataFrame, transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Row counts of the staged tables and the count of transactions without a customer.
    Reports only; each count is one aggregate, so empty input gives 0."""
    c = customers.agg(F.count(F.lit(1)).alias("n")).select(F.lit("customers").alias("check_name"), "n")
    t = transactions.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("customer_id").isNull()).alias("n_null")
    )
    t_rows = t.select(
        F.explode(
            F.array(
                F.struct(F.lit("transactions").alias("check_name"), F.col("n").alias("n")),
                F.struct(F.lit("transactions_null_customer").alias("check_name"), F.col("n_null").alias("n")),
            )
        ).alias("r")
    ).select("r.check_name", "r.n")
    p = products.agg(F.count(F.lit(1)).alias("n")).select(F.lit("products").alias("check_name"), "n")
    return c.unionByName(t_rows).unionByName(p).select(
        "check_name", F.col("n").cast("bigint").alias("row_count")
    )


# ---------------------------------------------------------------- production


def sales_fact(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Quantity, revenue and distinct transactions per date, customer, product, category and
    country. NULL and unknown keys drop out; repeated dimension rows multiply sums.

    Lines are summed per date, customer and product first and stored, so that the customers and
    products with most of the sales can be told and dealt over many tasks in the joins. A customer
    staged k times with a country, and a product m times with a category, count each sum k * m times.
    """
    sums = (
        transactions.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(F.col("transaction_date").alias("sales_date"), "customer_id", "product_id")
        .agg(
            F.sum("quantity").alias("_quantity"),
            F.sum("transaction_total").alias("_sales"),
            F.count_distinct("transaction_id").alias("transaction_count"),
        )
    )
    sums = store(sums, run_dir(transactions.sparkSession, "sales-fact"), "sums")
    countries = customers.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("_k"))
    categories = products.groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("_m"))
    busy_customers, busy_products = crowded_keys(sums, "customer_id"), crowded_keys(sums, "product_id")
    joined = spread_join(spread_join(sums, countries, "customer_id", busy_customers), categories, "product_id", busy_products)
    copies = F.col("_k") * F.col("_m")
    return joined.select(
        "sales_date", "customer_id", "product_id", "category", "country",
        (F.col("_quantity") * copies).cast("bigint").alias("quantity_sold"),
        (F.col("_sales") * copies).cast(TOTAL).alias("total_sales"),
        "transaction_count",
    )


def customer_summary(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Lifetime transactions, value and last purchase per customer version; customers who never
    bought are kept with 0, NULL, NULL.

    Transactions are reduced to one row per customer first, then joined to the customer versions.
    They are summed per transaction before that, as counting the distinct transactions of a customer
    in one step would gather all of them in one task. A version staged k times pairs with every line
    k times, so its value is k times the customer's line total.
    """
    per_transaction = (
        transactions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "transaction_id")
        .agg(F.sum("transaction_total").alias("_value"), F.max("transaction_date").alias("_last"))
    )
    per_customer = per_transaction.groupBy("customer_id").agg(
        F.count("transaction_id").alias("_txns"), F.sum("_value").alias("_value"), F.max("_last").alias("_last")
    )
    versions = customers.groupBy("customer_id", "name", "email", "country", "created_at").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    j = versions.join(per_customer, "customer_id", "left")
    return j.select(
        "customer_id", "name", "email", "country", "created_at",
        F.coalesce(F.col("_txns"), F.lit(0)).cast("bigint").alias("lifetime_transactions"),
        (F.col("_value") * F.col("_copies")).cast(TOTAL).alias("lifetime_value"),
        F.col("_last").alias("last_purchase_date"),
    )


# ---------------------------------------------------------------- views


def daily_sales_view(fact: DataFrame) -> DataFrame:
    """Per day: revenue, distinct buyers, units, revenue per distinct buyer; newest first."""
    daily = fact.groupBy("sales_date").agg(
        F.sum("total_sales").cast(TOTAL).alias("daily_total"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity_sold").cast("bigint").alias("units_sold"),
    )
    return daily.withColumn(
        "avg_order_value", rounded_ratio(F.col("daily_total"), F.col("unique_customers"))
    ).orderBy(F.col("sales_date").desc_nulls_first())


def top_products_view(fact: DataFrame) -> DataFrame:
    """Units and revenue per product and category, highest revenue first, no cut."""
    return (
        fact.groupBy("product_id", "category")
        .agg(
            F.sum("quantity_sold").cast("bigint").alias("total_quantity"),
            F.sum("total_sales").cast(TOTAL).alias("total_sales"),
        )
        .orderBy(F.col("total_sales").desc_nulls_first(), "product_id", "category")
    )


def segment_of_customers(summary: DataFrame) -> DataFrame:
    """Buying customer versions labelled VIP, Gold, Silver or Bronze by lifetime value."""
    return summary.where(F.col("lifetime_transactions") > 0).select(
        "customer_id",
        "name",
        "email",
        "country",
        "created_at",
        "lifetime_value",
        value_segment(F.col("lifetime_value")).alias("segment"),
    )


def customer_segments_view(summary: DataFrame) -> DataFrame:
    """Count, rounded total and mean, and latest purchase per value segment of buyers."""
    buyers = summary.where(F.col("lifetime_transactions") > 0).withColumn(
        "segment", value_segment(F.col("lifetime_value"))
    )
    seg = buyers.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("lifetime_value").alias("_total"),
        F.count("lifetime_value").alias("_valued"),
        F.max("last_purchase_date").alias("most_recent_purchase"),
    )
    return seg.select(
        "segment",
        "customer_count",
        F.round("_total", 2).cast(TOTAL).alias("segment_total_value"),
        rounded_ratio(F.col("_total"), F.col("_valued")).alias("avg_customer_value"),
        "most_recent_purchase",
    ).orderBy(F.col("segment_total_value").desc_nulls_last(), "segment")


# ---------------------------------------------------------------- reconciliation


def unmatched_lines(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Staged transaction lines that drop out of the fact, with the first reason that applies."""
    known_c = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    known_p = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    t = (
        transactions.select("file_name", "line_no", "transaction_id", "customer_id", "product_id")
        .join(known_c.withColumn("_c", F.lit(True)), "customer_id", "left")
        .join(known_p.withColumn("_p", F.lit(True)), "product_id", "left")
    )
    reason = (
        F.when(F.col("customer_id").isNull(), "null_customer")
        .when(F.col("_c").isNull(), "unknown_customer")
        .when(F.col("product_id").isNull(), "null_product")
        .when(F.col("_p").isNull(), "unknown_product")
    )
    return (
        t.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "transaction_id", "customer_id", "product_id", "reason")
    )


def repeated_customer_keys(customers: DataFrame) -> DataFrame:
    """Customer rows whose id was seen earlier in delivery order (file, then line); the first
    row wins. One winner row per id is aggregated map-side, then joined back."""
    c = customers.where(F.col("customer_id").isNotNull())
    order = F.struct("file_name", "line_no")
    winners = c.groupBy("customer_id").agg(
        F.min_by(
            F.struct("file_name", "line_no", "name", "email", "country", "created_at"), order
        ).alias("w"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 1)
    j = c.join(winners, "customer_id", "inner").where(
        ~((F.col("file_name") == F.col("w.file_name")) & (F.col("line_no") == F.col("w.line_no")))
    )
    same = (
        F.col("name").eqNullSafe(F.col("w.name"))
        & F.col("email").eqNullSafe(F.col("w.email"))
        & F.col("country").eqNullSafe(F.col("w.country"))
        & F.col("created_at").eqNullSafe(F.col("w.created_at"))
    )
    return j.select(
        "file_name",
        "line_no",
        "customer_id",
        F.col("w.file_name").alias("first_file_name"),
        F.col("w.line_no").alias("first_line_no"),
        same.alias("identical"),
    )


def preview(lines_by_feed: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """Any ``n`` lines of each feed, unchanged."""
    parts = [df.select(*LINE_COLUMNS).limit(n).select(F.lit(f).alias("feed"), *LINE_COLUMNS)
             for f, df in lines_by_feed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs


def _staged(spark: SparkSession, root: str, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    ts = resolve_as_of(spark, as_of)
    return (
        staged_customers(feed_lines(spark, root, "customers"), ts),
        staged_transactions(feed_lines(spark, root, "transactions"), ts),
        staged_products(feed_lines(spark, root, "products"), ts),
    )


def feed_json_check(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Lines of the three feeds that are not exactly one JSON object, written to the
    quarantine table ``<out_dir>/quarantine/feed_lines``."""
    bad = malformed(all_feed_lines(spark, root))
    return store(bad, run_dir(spark, "sales", out_dir), "quarantine/feed_lines")


def stage_customers(spark: SparkSession, root: str, as_of="default", out_dir: str | None = None) -> DataFrame:
    """Staged customers, written to ``<out_dir>/staging/customers``."""
    df = staged_customers(feed_lines(spark, root, "customers"), resolve_as_of(spark, as_of))
    return store(df, run_dir(spark, "sales", out_dir), "staging/customers")


def stage_transactions(spark: SparkSession, root: str, as_of="default", out_dir: str | None = None) -> DataFrame:
    """Staged transaction lines, written to ``<out_dir>/staging/transactions``."""
    df = staged_transactions(feed_lines(spark, root, "transactions"), resolve_as_of(spark, as_of))
    return store(df, run_dir(spark, "sales", out_dir), "staging/transactions")


def stage_products(spark: SparkSession, root: str, as_of="default", out_dir: str | None = None) -> DataFrame:
    """Staged products, written to ``<out_dir>/staging/products``."""
    df = staged_products(feed_lines(spark, root, "products"), resolve_as_of(spark, as_of))
    return store(df, run_dir(spark, "sales", out_dir), "staging/products")


def staging_validation(spark: SparkSession, root: str, as_of="default") -> DataFrame:
    """Counts of the staged tables and of transactions without a customer."""
    return staging_checks(*_staged(spark, root, as_of))


def fact_sales(spark: SparkSession, root: str, as_of="default", out_dir: str | None = None) -> DataFrame:
    """The production sales fact, written to ``<out_dir>/production/fact_sales``."""
    c, t, p = _staged(spark, root, as_of)
    return store(sales_fact(t, c, p), run_dir(spark, "sales", out_dir), "production/fact_sales")


def dim_customers(spark: SparkSession, root: str, as_of="default", out_dir: str | None = None) -> DataFrame:
    """The production customer summary, written to ``<out_dir>/production/dim_customers``."""
    c, t, _ = _staged(spark, root, as_of)
    return store(customer_summary(c, t), run_dir(spark, "sales", out_dir), "production/dim_customers")


def daily_sales(spark: SparkSession, root: str, as_of="default") -> DataFrame:
    """Daily sales over the fact, newest day first."""
    c, t, p = _staged(spark, root, as_of)
    view = daily_sales_view(sales_fact(t, c, p))
    view.createOrReplaceTempView("vw_daily_sales")
    return view


def top_products(spark: SparkSession, root: str, as_of="default") -> DataFrame:
    """Revenue and units per product and category, highest revenue first."""
    c, t, p = _staged(spark, root, as_of)
    view = top_products_view(sales_fact(t, c, p))
    view.createOrReplaceTempView("vw_top_products")
    return view


def customer_segments(spark: SparkSession, root: str, as_of="default") -> DataFrame:
    """Value segments of buying customers."""
    c, t, _ = _staged(spark, root, as_of)
    view = customer_segments_view(customer_summary(c, t))
    view.createOrReplaceTempView("vw_customer_segments")
    return view


def customer_segment_of(spark: SparkSession, root: str, as_of="default") -> DataFrame:
    """The segment of every buying customer version."""
    c, t, _ = _staged(spark, root, as_of)
    return segment_of_customers(customer_summary(c, t))


def unmatched_transaction_lines(spark: SparkSession, root: str, as_of="default") -> DataFrame:
    """Staged lines missing from the fact, with the reason."""
    c, t, p = _staged(spark, root, as_of)
    return unmatched_lines(t, c, p)


def customer_key_duplicates(spark: SparkSession, root: str, as_of="default") -> DataFrame:
    """Repeated customer ids after the first delivery."""
    c = staged_customers(feed_lines(spark, root, "customers"), resolve_as_of(spark, as_of))
    return repeated_customer_keys(c)


def untyped_feed_values(spark: SparkSession, root: str) -> DataFrame:
    """Feed values that cannot take their column's type, to repair them at the source."""
    parts = [untyped_values(feed_lines(spark, root, f), f) for f in FEEDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def feed_preview(spark: SparkSession, root: str) -> DataFrame:
    """Five lines of each raw feed."""
    return preview({f: feed_lines(spark, root, f, as_stored=True) for f in FEEDS})


AUDIT_SCHEMA = StructType(
    [
        StructField("load_timestamp", TimestampNTZType()),
        StructField("stage_name", StringType()),
        StructField("table_name", StringType()),
        StructField("row_count", LongType()),
        StructField("success_indicator", BooleanType()),
    ]
)


def _register(spark: SparkSession, base: str, layer: str, table: str) -> None:
    """Name a written table ``<layer>.<table>`` in the session catalog (external Parquet)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{base}/{layer}'")
    spark.sql(f"DROP TABLE IF EXISTS {layer}.{table}")
    spark.catalog.createTable(f"{layer}.{table}", path=f"{base}/{layer}/{table}", source="parquet")


def sales_full_refresh(
    spark: SparkSession, root: str, as_of="default", out_dir: str | None = None, catalog: bool = False,
    delivered_before: _dt.date | None = None,
) -> DataFrame:
    """Rebuild raw, staging and production from the feeds, define the three views and append
    one audit row per written table to the load-audit history. Layer tables are replaced; the
    audit history is appended to. Returns this run's audit rows.

    Each layer is written and read back before the next is built, so every later step reads
    stored Parquet rather than recomputing the JSON parse. With ``catalog`` the layer tables are
    also named ``raw.*``, ``staging.*`` and ``production.*`` in the session catalog. With
    ``delivered_before`` only feed files delivered before that day are read.
    """
    ts = resolve_as_of(spark, as_of)
    base = run_dir(spark, "sales", out_dir)
    audit_rows: list[tuple] = []

    def _write(stage: str, table: str, df: DataFrame, audited: bool = True) -> DataFrame:
        path = f"{base}/{stage}/{table}"
        try:
            stored = write_table(df, path)
            count = stored.count()
        except Exception:
            if audited:
                audit_rows.append((ts, stage, table, None, False))
                _append_audit(spark, base, audit_rows)
            raise
        if audited:
            audit_rows.append((ts, stage, table, count, True))
        if catalog:
            _register(spark, base, stage, table)
        return stored

    raw = {f: _write("raw", FEEDS[f], feed_lines(spark, root, f, delivered_before), audited=False) for f in FEEDS}
    c = _write("staging", "customers", staged_customers(raw["customers"], ts))
    t = _write("staging", "transactions", staged_transactions(raw["transactions"], ts))
    p = _write("staging", "products", staged_products(raw["products"], ts))
    fact = _write("production", "fact_sales", sales_fact(t, c, p))
    dim = _write("production", "dim_customers", customer_summary(c, t))
    daily_sales_view(fact).createOrReplaceTempView("vw_daily_sales")
    top_products_view(fact).createOrReplaceTempView("vw_top_products")
    customer_segments_view(dim).createOrReplaceTempView("vw_customer_segments")
    return _append_audit(spark, base, audit_rows)


def _append_audit(spark: SparkSession, base: str, rows: list[tuple]) -> DataFrame:
    run = spark.createDataFrame(rows, AUDIT_SCHEMA)
    run.write.mode("append").parquet(f"{base}/audit/load_audit")
    return run


def load_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """All audit rows of every run, newest first."""
    return spark.read.parquet(f"{out_dir}/audit/load_audit").orderBy(F.col("load_timestamp").desc())


#: New Year's refreshes whose row counts are compared.
REFRESH_DAYS = (_dt.date(2023, 1, 1), _dt.date(2024, 1, 1), _dt.date(2025, 1, 1))


def load_audit_history(spark: SparkSession, root: str, out_dir: str | None = None, days: tuple[_dt.date, ...] = REFRESH_DAYS) -> DataFrame:
    """Replay a refresh per day, each over the files delivered by then and the last over all of
    them, and return the load audit of all refreshes, newest first."""
    base = run_dir(spark, "sales", out_dir)
    for day in days:
        as_of = _dt.datetime.combine(day, _dt.time())
        sales_full_refresh(spark, root, as_of, base, delivered_before=None if day == days[-1] else day)
    return load_audit(spark, base)
