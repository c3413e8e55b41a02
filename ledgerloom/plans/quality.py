"""Data-quality jobs over the record-keeping tables: foreign keys, declared text widths and
master keys. Each writes its violations to a table when given an output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.quality import key_violations, orphans, overlong, union_all
from ledgerloom.context import run_dir
from ledgerloom.sources.tables import read_table, store

# Foreign keys: (child table, child key column, fk column, parent table, parent key column).
FOREIGN_KEYS = [
    ("employees", "employee_id", "department_id", "departments", "department_id"),
    ("stock_products", "product_id", "category_id", "stock_categories", "category_id"),
    ("stock_moves", "seq", "product_id", "stock_products", "product_id"),
    ("payroll_calls", "seq", "employee_id", "employees", "employee_id"),
    ("exam_calls", "seq", "student_id", "students", "student_id"),
    ("exam_calls", "seq", "subject_id", "subjects", "subject_id"),
]

# Declared text widths in bytes: (table, key column, text column, limit).
TEXT_WIDTHS = [
    ("employees", "employee_id", "first_name", 50),
    ("employees", "employee_id", "last_name", 50),
    ("students", "student_id", "first_name", 50),
    ("students", "student_id", "last_name", 50),
    ("stock_products", "product_id", "product_name", 50),
    ("departments", "department_id", "department_name", 50),
    ("stock_categories", "category_id", "category_name", 50),
    ("subjects", "subject_id", "subject_name", 50),
]

# Master tables: (table, primary key, required unique name or None).
MASTER_KEYS = [
    ("departments", "department_id", "department_name"),
    ("employees", "employee_id", None),
    ("stock_categories", "category_id", "category_name"),
    ("stock_products", "product_id", None),
    ("subjects", "subject_id", "subject_name"),
    ("students", "student_id", None),
]


def _violations(df: DataFrame, out_dir: str | None, table: str) -> DataFrame:
    return store(df, run_dir(df.sparkSession, "quality", out_dir), table)


def orphan_keys(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rows whose non-NULL reference matches no parent row."""
    parts = [
        orphans(read_table(spark, root, c), c, k, fk, read_table(spark, root, p), pk)
        for c, k, fk, p, pk in FOREIGN_KEYS
    ]
    return _violations(union_all(parts), out_dir, "orphan_keys")


def column_bounds_check(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Text values longer than their declared width in UTF-8 bytes."""
    parts = [overlong(read_table(spark, root, t), t, k, c, n) for t, k, c, n in TEXT_WIDTHS]
    return _violations(union_all(parts), out_dir, "column_bounds")


def master_key_checks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Missing or repeated primary keys and required names of the master tables."""
    parts = []
    for table, key, name in MASTER_KEYS:
        df = read_table(spark, root, table)
        parts.append(key_violations(df, table, key))
        if name:
            parts.append(key_violations(df, table, name, empty_is_null=True))
    return _violations(union_all(parts), out_dir, "master_keys")
