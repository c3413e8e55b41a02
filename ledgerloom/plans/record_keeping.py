"""Carry out the payroll, stock and exam logs in several runs, each going on from the last."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.context import run_dir
from ledgerloom.operators.numbering import dense_number
from ledgerloom.plans import exams, inventory, payroll
from ledgerloom.sources.runs import finished_runs
from ledgerloom.sources.tables import read_table


def consecutive_parts(log: DataFrame, parts: int) -> Iterator[DataFrame]:
    """The log in order of seq, cut into parts that differ by one row at most, larger ones first.
    With fewer rows than parts there are fewer parts."""
    size, larger = divmod(log.count(), parts)
    ends = [k * size + min(k, larger) for k in range(1, parts + 1)]
    numbered = dense_number(log.select("seq"), ["seq"], "_place")
    last = [r.seq for r in numbered.where(F.col("_place").isin(ends)).orderBy("seq").collect()]
    for low, high in zip([None, *last], last):
        yield log.where((F.col("seq") <= high) & (F.lit(True) if low is None else F.col("seq") > low))


def in_runs(spark: SparkSession, log: DataFrame, parts: int, folder: str, carry_out: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Carry out the log part by part in one folder and return its finished runs."""
    for part in consecutive_parts(log, parts):
        carry_out(part, folder)
    return finished_runs(spark, folder)


def record_keeping_runs(spark: SparkSession, root: str, out_dir: str | None = None, parts: int = 4) -> DataFrame:
    """All three logs, each in ``parts`` runs: what every run was asked, recorded and left stored."""
    base = run_dir(spark, "records", out_dir)
    table = lambda name: read_table(spark, root, name)
    jobs = {
        "payroll": ("payroll_calls", lambda part, folder: payroll.replay_calls(spark, table("employees"), part, out_dir=folder)),
        "stock": ("stock_moves", lambda part, folder: inventory.apply_movements(spark, table("stock_products"), part, out_dir=folder)),
        "exams": ("exam_calls", lambda part, folder: exams.record_exam_batch(spark, table("subjects"), table("students"), part, out_dir=folder)),
    }
    # The logs have nothing to do with each other, so Spark works on their many small jobs side by side.
    with ThreadPoolExecutor(len(jobs)) as side_by_side:
        done = side_by_side.map(lambda name: in_runs(spark, table(jobs[name][0]), parts, f"{base}/{name}", jobs[name][1]), jobs)
        runs = [finished.select(F.lit(name).alias("log_name"), "*") for name, finished in zip(jobs, done)]
    return runs[0].unionByName(runs[1]).unionByName(runs[2])
