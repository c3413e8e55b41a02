"""Printable reports as ordered lines: (report key, line_no, line).

Each report can be written as one text file (``write_report_files``): lines are repartitioned
by report key and sorted by line number inside each task, then written, so every report lands in
its own folder as a single file with its lines in order.

A report is a blank line, a rule, a title, the rule, column headings, a dashed line, the body
and the rule again. Headers come from the parent table, so a report without body lines still
has its seven lines. Body lines are numbered per report by ``dense_number``, which spreads a
report holding most of the rows over many tasks.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.numbering import dense_number

HEADER_LINES = 6


def header_lines(rule_width: int, title: Column, headings: str, dashes: str) -> Column:
    """The six header lines as an array column."""
    rule = F.lit("=" * rule_width)
    return F.array(F.lit(""), rule, title, rule, F.lit(headings), F.lit(dashes))


def assemble(
    parents: DataFrame,
    key: str,
    headers: Column,
    body: DataFrame,
    order: Sequence[str | Column],
    rule_width: int,
) -> DataFrame:
    """Union header, numbered body and footer lines of every report.

    ``parents`` has one row per report with column ``key``; ``headers`` is an array column
    over it. ``body`` has ``key``, ``line`` and the ``order`` columns.
    """
    heads = parents.select(key, F.posexplode(headers).alias("pos", "line")).select(
        key, (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )
    body = body.join(parents.select(key), key, "left_semi")
    numbered = dense_number(body, order, "_n", partition_by=[key])
    body_lines = numbered.select(
        key, (F.col("_n") + HEADER_LINES).cast("bigint").alias("line_no"), "line"
    )
    counts = body.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    footer = (
        parents.select(key)
        .join(counts, key, "left")
        .select(
            key,
            (F.coalesce(F.col("_c"), F.lit(0)) + HEADER_LINES + 1).cast("bigint").alias("line_no"),
            F.lit("=" * rule_width).alias("line"),
        )
    )
    return heads.unionByName(body_lines).unionByName(footer)


def _file_writer(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Writes (report_key, line) rows, sorted by report, as one file per report under a mounted
    ``folder``. A file gets its name when it is complete, so a repeated task replaces it as a whole."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        report = file = None
        files = 0

        def finish() -> None:
            if file is not None:
                file.close()
                os.replace(file.name, os.path.join(os.path.dirname(file.name), "part-00000.txt"))

        for batch in batches:
            keys, lines = batch["report_key"].to_numpy(), batch["line"].to_numpy()
            starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for start, end in pairwise([0, *starts.tolist(), len(keys)]):
                if start == end:
                    continue
                if file is None or keys[start] != report:
                    finish()
                    report = keys[start]
                    path = os.path.join(folder, f"report_key={report}")
                    os.makedirs(path, exist_ok=True)
                    file = open(os.path.join(path, f".{uuid.uuid4().hex}"), "wb")
                    files += 1
                file.write(b"\n".join(lines[start:end]) + b"\n")
        finish()
        yield pd.DataFrame({"files": [files]})

    return write


def write_report_files(lines: DataFrame, key: str, folder: str) -> DataFrame:
    """Write (key, line_no, line) rows as one text file per key under ``folder``; returns
    (report_key, line_count), the lines written per report. ``lines`` should be a stored
    table, so that the write and the counts read the same rows.

    The shuffle gets an explicit partition count (several per core) so that adaptive execution
    cannot coalesce thousands of small reports into one task that writes every file in turn.

    On a mounted file system the tasks write the files themselves: Spark's writer starts a process
    there for each file and folder to set its permissions, and moves all files one by one at the end,
    which takes far longer than writing a report. Elsewhere Spark's writer is used.
    """
    spark = lines.sparkSession
    n = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = lines.select(F.col(key).alias("report_key"), "line_no", "line")
    ordered = keyed.repartition(n, "report_key").sortWithinPartitions("report_key", "line_no").select("report_key", "line")

    def write(rows: DataFrame) -> None:
        rows.write.mode("overwrite").partitionBy("report_key").option("encoding", "UTF-8").text(folder)

    write(ordered.limit(0))  # replaces the reports of an earlier run
    mounted = re.sub(r"^file:(//)?(?=/)", "", folder)
    if os.path.exists(os.path.join(mounted, "_SUCCESS")):
        named = ordered.select(
            F.coalesce(F.col("report_key").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")).alias("report_key"),
            F.coalesce("line", F.lit("")).cast("binary").alias("line"),
        )
        named.mapInPandas(_file_writer(mounted), "files long").agg(F.sum("files")).collect()
    else:
        write(ordered)
    return keyed.groupBy(F.col("report_key").cast("bigint").alias("report_key")).agg(
        F.count(F.lit(1)).alias("line_count")
    )
