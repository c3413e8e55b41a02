"""The three JSON landing feeds: one document per line, with its file and line number."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.json_fields import is_object_line, wrapped
from ledgerloom.sources.tables import read_table

# Feed label -> landed table name.
FEEDS = {"customers": "customer_feed", "transactions": "txn_feed", "products": "product_feed"}
LINE_COLUMNS = ["file_name", "line_no", "raw_data"]


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it has fewer partitions than the cluster has cores
    (a file with few row groups); large inputs already have more and pass unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def delivery_day(file_name: Column) -> Column:
    """The first folder of a landing path that is a date, or NULL."""
    folders = F.split(file_name, "/")
    days = F.transform(F.slice(folders, 1, F.size(folders) - 1), lambda f: F.when(f.rlike(r"^\d{4}-\d{2}-\d{2}$"), f.try_cast("date")))
    return F.get(F.filter(days, lambda d: d.isNotNull()), F.lit(0))


def feed_lines(spark: SparkSession, root: str, feed: str, before: _dt.date | None = None, as_stored: bool = False) -> DataFrame:
    """All lines of one feed with the declared line schema, or those delivered before a day.
    They are spread over all cores, unless they are wanted ``as_stored``, as for a short look."""
    table = read_table(spark, root, FEEDS[feed])
    df = table if before is None else table.where(delivery_day(F.col("file_name")) < F.lit(before))
    df = df if as_stored else spread(df)
    return df.select(
        F.col("file_name").cast("string"),
        F.col("line_no").cast("bigint"),
        F.col("raw_data").cast("string"),
    )


def all_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every feed, labelled with the feed name."""
    parts = [feed_lines(spark, root, f).select(F.lit(f).alias("feed"), *LINE_COLUMNS) for f in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_parsed(lines: DataFrame) -> DataFrame:
    """Parse each line once: ``_probe`` holds the parsed line, ``_well_formed`` whether the line
    is exactly one JSON object."""
    return lines.withColumn("_probe", wrapped(F.col("raw_data"))).withColumn(
        "_well_formed", is_object_line(F.col("raw_data"), F.col("_probe"))
    )


def malformed(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object. The test runs once per line over the parsed
    value inside a generator, so the optimizer cannot re-parse the line in a pushed filter."""
    row = F.struct(*[F.col(c).alias(c) for c in lines.columns])
    return with_parsed(lines).select(F.inline(F.when(~F.col("_well_formed"), F.array(row))))
