"""Line deduplication by spread: a line that many sites carry is boilerplate.

A HyperLogLog sketch per line hash collects the distinct sites of each line; sketches merge
during aggregation, so a line on every page costs no more than a rare one. Lines whose estimate
lies near the threshold are counted exactly. The first occurrence of a boilerplate line in the
corpus stays, every other one goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.context import shared_dir
from ledgerloom.llm.columns import BLANKS, present, replace_text
from ledgerloom.sources.tables import read_table

#: Size of a sketch (2**10 registers) and its relative error with a wide margin.
SKETCH_BITS, SKETCH_ERROR = 10, 0.15
#: Lines on this many distinct sites are boilerplate.
MIN_SITES = 3


def line_hash(line: Column) -> list[Column]:
    """128 bits for the line without blanks at its ends, so that no two lines of a large corpus meet."""
    bare = F.btrim(line, F.lit(BLANKS))
    return [F.xxhash64(bare).alias("h1"), F.xxhash64(F.lit("line"), bare).alias("h2")]


def lines_of(rows: DataFrame) -> DataFrame:
    """row, site, at and hash of every line that has a word."""
    lines = rows.select("row", "site", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.where(F.btrim("line", F.lit(BLANKS)) != "").select("row", "site", "at", *line_hash(F.col("line")))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """h1, h2, sites and ``first`` (row, at) of the lines that at least ``min_sites`` sites carry."""
    sketched = lines.groupBy("h1", "h2").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("estimate"), F.min(F.struct("row", "at")).alias("first"))
    near = (F.col("estimate") >= min_sites * (1 - SKETCH_ERROR)) & (F.col("estimate") <= min_sites * (1 + SKETCH_ERROR) + 1)
    likely = sketched.where(F.col("estimate") >= min_sites * (1 - SKETCH_ERROR)).withColumn("near", near).checkpoint()
    exact = (
        lines.join(likely.where("near").select("h1", "h2"), ["h1", "h2"], "left_semi")
        .groupBy("h1", "h2", "site").agg(F.lit(1).alias("one")).groupBy("h1", "h2").agg(F.count("*").alias("exact"))
    )
    counted = likely.join(exact, ["h1", "h2"], "left").withColumn("sites", F.coalesce("exact", "estimate"))
    return counted.where(F.col("sites") >= min_sites).select("h1", "h2", "sites", "first")


def remove_boilerplate(docs: DataFrame, site_col: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines removed, plus ``_removed``, the number of lines that went.

    The first occurrence is that in the smallest doc_id. Null texts become empty, a null site
    counts as one site, blank lines never count. Texts without boilerplate stay as they are.
    Of repeated rows with one doc_id, each keeps what that document keeps.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col("doc_id").alias("row"), present(F.col(site_col).cast("string")).alias("site"), present(F.col("text")).alias("text"))
    lines = lines_of(rows)
    common = boilerplate_lines(lines, min_sites)
    surplus = (
        lines.select("row", "at", "h1", "h2").join(common, ["h1", "h2"])
        .where((F.col("row") != F.col("first.row")) | (F.col("at") != F.col("first.at")))
        .groupBy("row").agg(F.collect_set("at").alias("_drop"))
    )
    cut = docs.select(F.col("doc_id").alias("_key"), F.struct("*").alias("_row")).join(surplus.withColumnRenamed("row", "_key"), "_key", "left")
    old = present(F.col("_row.text"))
    kept = F.array_join(F.filter(F.split(old, "\n"), lambda line, at: ~F.array_contains("_drop", at)), "\n")
    cleaned = cut.withColumns({"_clean": F.when(F.col("_drop").isNull(), old).otherwise(kept), "_n": F.coalesce(F.size("_drop"), F.lit(0))})
    return replace_text(cleaned.select("_row.*", "_clean", "_n"), F.col("_clean")).select(*docs.columns, F.col("_n").alias("_removed"))


def dedupe_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated boilerplate; documents that held nothing else go."""
    cleaned = remove_boilerplate(docs)
    return cleaned.where((F.col("_removed") == 0) | (F.btrim("text", F.lit(BLANKS)) != "")).drop("_removed")


def boilerplate_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without boilerplate lines, and how many lines were removed."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs).select("doc_id", F.col("_removed").cast("bigint").alias("n_removed_lines"), "text")
