"""Writing every printable report as one ordered UTF-8 text file per report.

Lines are repartitioned by report key and sorted by line number inside each task, then written:
every report lands in its own folder as a single file with its lines in order. Line counts come from the stored lines that the files are written from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.context import run_dir
from ledgerloom.plans import exams, inventory, payroll
from ledgerloom.plans.reports import write_report_files


def export_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Department salary reports, category stock reports and student report cards, each report
    in its own file under a folder per report type. Returns (report, report_key, line_count)."""
    base = run_dir(spark, "reports", out_dir)
    departments = payroll.department_report_lines(spark, root, f"{base}/_lines")
    categories = inventory.category_report_lines(spark, root, f"{base}/_lines")
    students = exams.stored_report_cards(spark, root, f"{base}/_lines")
    parts = [
        write_report_files(departments, "department_id", f"{base}/department").select(
            F.lit("department").alias("report"), "report_key", "line_count"
        ),
        write_report_files(categories, "category_id", f"{base}/category").select(
            F.lit("category").alias("report"), "report_key", "line_count"
        ),
        write_report_files(students, "student_id", f"{base}/student").select(
            F.lit("student").alias("report"), "report_key", "line_count"
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def report_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export every report of the landed tables in ``root``."""
    return export_reports(spark, root, out_dir)
