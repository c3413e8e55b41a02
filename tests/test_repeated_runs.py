"""Several runs into one folder: ids go on, stock carries over, earlier rows stay. All rows are made up."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from ledgerloom.plans import  report_export, sales
from tests.helpers import write_tables

DAY = dt.datetime(2024, 5, 6, 7, 8)


def feeds(spark, root, customers, transactions, products):
    schema = "file_name string, line_no long, raw_data string"
    rows = lambda lines: [(name, n, raw if isinstance(raw, str) else json.dumps(raw)) for n, (name, raw) in enumerate(lines, 1)]
    write_tables(spark, root, {t: (rows(lines), schema) for t, lines in (("customer_feed", customers), ("txn_feed", transactions), ("product_feed", products))})


def test_load_audit_lists_each_refresh_newest_first(spark, scratch):
    old, new = "landing/2022-05-01/a.json", "landing/x/2023-99-99/2023-05-01/2021-01-01.json"
    feeds(spark, f"{scratch}/in", [(old, {"customer_id": 1}), (new, {"customer_id": 2}), ("2020-01-01", {"customer_id": 3})], [], [])
    rows = sales.load_audit_history(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert len(rows) == 15 and all(r.success_indicator for r in rows)
    assert [r.load_timestamp.year for r in rows] == [2025] * 5 + [2024] * 5 + [2023] * 5
    assert [r.row_count for r in rows if (r.stage_name, r.table_name) == ("staging", "customers")] == [3, 2, 1]


def test_untyped_values_are_listed_with_their_text(spark, scratch):
    feeds(
        spark, scratch,
        [("c", {"customer_id": 12.7, "created_at": "2024-02-30 10:00:00"}), ("c", {"customer_id": "12", "created_at": None}), ("c", "{broken")],
        [("t", {"transaction_id": True, "customer_id": "", "product_id": 9223372036854775808, "quantity": 2, "unit_price": 100000000, "transaction_date": "2024-02-30"}),
         ("t", {"quantity": 10**13, "unit_price": 999999})],
        [("p", {"product_id": 5, "unit_price": True, "supplier_id": "7"})],
    )
    found = {(r.feed, r.line_no, r.key_name, r.value) for r in sales.untyped_feed_values(spark, scratch).collect()}
    assert found == {
        ("customers", 1, "customer_id", "12.7"), ("customers", 1, "created_at", "2024-02-30 10:00:00"),
        ("transactions", 1, "transaction_id", "true"), ("transactions", 1, "customer_id", ""),
        ("transactions", 1, "product_id", "9223372036854775808"), ("transactions", 1, "unit_price", "100000000"),
        ("transactions", 1, "transaction_date", "2024-02-30"), ("transactions", 2, "transaction_total", None),
        ("products", 1, "unit_price", "true"),
    }


def test_every_report_becomes_one_file(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    written = {(r.report, r.report_key): r.line_count for r in report_export.report_export(spark, root, scratch).collect()}
    for kind, table, key in (("department", "departments", "department_id"), ("category", "stock_categories", "category_id"), ("student", "students", "student_id")):
        keys = {r[0] for r in spark.read.parquet(f"{root}/{table}.parquet").select(key).collect()}
        files = spark.read.text(f"{scratch}/{kind}", wholetext=True).collect()
        assert {k for r, k in written if r == kind} == keys == {r.report_key for r in files} and len(files) == len(keys)
        assert all(r.value.count("\n") == written[kind, r.report_key] for r in files)
