"""Student roster: adding students under caller-given ids and listing them."""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import day_month_year, plain_number, text_or_empty
from ledgerloom.operators.quality import first_wins

# Declared widths in UTF-8 bytes.
NAME_BYTES = 50
DEPT_BYTES = 30

ROSTER_COLUMNS = ["stu_id", "stu_name", "stu_dept", "marks", "created_on"]


def add_students(
    rows: DataFrame, as_of: _dt.datetime, existing: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split requested rows (stu_id, stu_name, stu_dept, marks) into (stored, refused).

    Refused, first reason first: NULL id, name over 50 bytes, department over 30 bytes, id
    already stored (in ``existing`` or by an earlier row in id order). Stored rows are stamped
    with ``created_on = as_of`` whatever the input says.
    """
    reason = (
        F.when(F.col("stu_id").isNull(), F.lit("NULL_KEY"))
        .when(F.octet_length("stu_name") > NAME_BYTES, F.lit("NAME_TOO_LONG"))
        .when(F.octet_length("stu_dept") > DEPT_BYTES, F.lit("DEPT_TOO_LONG"))
    )
    r = rows.select("stu_id", "stu_name", "stu_dept", F.col("marks").cast("decimal(10,2)").alias("marks"))
    r = r.withColumn("reason", reason)
    bad = r.where(F.col("reason").isNotNull())
    ok = r.where(F.col("reason").isNull()).drop("reason")
    if existing is not None:
        taken = existing.select("stu_id").distinct()
        bad = bad.unionByName(ok.join(taken, "stu_id", "left_semi").withColumn("reason", F.lit("DUPLICATE_KEY")))
        ok = ok.join(taken, "stu_id", "left_anti")
    kept, repeats = first_wins(ok, "stu_id", ["stu_name", "stu_dept", "marks"])
    refused = bad.unionByName(repeats.withColumn("reason", F.lit("DUPLICATE_KEY")))
    stored = kept.withColumn("created_on", F.lit(as_of).cast("timestamp_ntz")).select(*ROSTER_COLUMNS)
    return stored, refused


def roster_lines(stored: DataFrame) -> DataFrame:
    """One ' | '-separated line per student, ordered by id; NULL fields print as empty."""
    line = F.concat_ws(
        " | ",
        text_or_empty(F.col("stu_id")),
        text_or_empty(F.col("stu_name")),
        text_or_empty(F.col("stu_dept")),
        text_or_empty(plain_number(F.col("marks"))),
        text_or_empty(day_month_year(F.col("created_on"))),
    )
    return stored.select("stu_id", line.alias("line")).orderBy("stu_id")


def add_students_job(spark: SparkSession, rows: DataFrame, as_of: _dt.datetime, out_dir: str) -> DataFrame:
    """Append accepted students to ``<out_dir>/stu`` (refusing ids already stored there) and
    refused rows with their reason to ``<out_dir>/stu_refused``. Returns the stored rows."""
    base = out_dir.rstrip("/")
    try:
        existing = spark.read.parquet(f"{base}/stu")
    except AnalysisException:
        existing = None
    stored, refused = add_students(rows, as_of, existing)
    # Both outputs are fixed before either write, since both read the table being appended to.
    stored = stored.checkpoint(eager=True)
    refused = refused.checkpoint(eager=True)
    refused.write.mode("append").parquet(f"{base}/stu_refused")
    stored.write.mode("append").parquet(f"{base}/stu")
    return stored
