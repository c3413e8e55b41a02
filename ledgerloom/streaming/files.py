"""Newly arrived text files as a stream of (file_name, line_no, raw_data) lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tasks for each core that list files.
LISTING_TASKS = 4
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def limit_listing_tasks(spark: SparkSession) -> None:
    """Let the session list files in at most a few tasks per core.

    Otherwise a stream takes a task for each file whenever it lists them, and the result of a task is
    many times larger than a file's entry. Streams read the setting as long as they run, so it stays.
    """
    tasks = LISTING_TASKS * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_SETTING)) > tasks:
        spark.conf.set(LISTING_SETTING, str(tasks))


def _strip_scheme(path: str) -> str:
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?", "", path).rstrip("/")


def file_lines_stream(spark: SparkSession, pattern: str, name_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every file matching ``pattern`` once, split into numbered lines.

    Each file is read whole (one value per file, so a file must stay under Spark's 2 GB value
    limit) and split on newlines; ``file_name`` is the file's path relative to ``name_root``.
    The source remembers the files it has seen in the query's checkpoint, so a file offered
    again is not read twice.
    """
    limit_listing_tasks(spark)
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return split_lines(reader.load(pattern), name_root)


def split_lines(files: DataFrame, name_root: str) -> DataFrame:
    """Whole-file rows (``value``) split into (file_name, line_no, raw_data); ``file_name`` is
    the path relative to ``name_root``. Empty files give no lines."""
    root = re.escape(_strip_scheme(name_root))
    path = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))
    rel = F.regexp_extract(path, f"^.*?{root}/(.*)$", 1)
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    # The name is taken before the split, so once for each file and not for each line.
    named = files.where(F.length("value") > 0).select(rel.alias("file_name"), F.split(body, "\n").alias("lines"))
    return (
        named.select("file_name", F.posexplode("lines").alias("pos", "raw_data"))
        .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "raw_data")
    )


def file_lines(spark: SparkSession, pattern: str, name_root: str) -> DataFrame:
    """Every file matching ``pattern`` read once as a batch, split into numbered lines."""
    return split_lines(spark.read.format("text").option("wholetext", "true").load(pattern), name_root)
