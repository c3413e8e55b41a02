"""End-to-end jobs over small hand-made tables (all names and values are made up for the test)."""

import datetime as dt
from decimal import Decimal

from ledgerloom.plans import  payroll, sales
from tests.helpers import write_tables

AS_OF = dt.datetime(2024, 3, 5, 10, 0)


def t(days):
    return AS_OF - dt.timedelta(days=days)


def test_raises_delete_earlier_payslips(spark, scratch):
    write_tables(spark, scratch, {
        "departments": ([(7, "Harbour"), (8, "Archive")], "department_id long, department_name string"),
        "employees": ([(11, "Noor", "Vance", 7, t(90), Decimal("30000")), (12, "Ilse", "Okoro", 7, t(80), Decimal("80000"))],
                      "employee_id long, first_name string, last_name string, department_id long, hire_date timestamp_ntz, basic_salary decimal(10,2)"),
        "payroll_calls": ([
            (1, "RUN", 11, Decimal(5), Decimal(100), None, t(7)), (2, "RUN", 12, Decimal(0), Decimal(0), None, t(6)),
            (3, "RUN", 12, Decimal(10), Decimal(0), None, t(5)), (4, "RAISE", 12, None, None, Decimal(90000), t(4)),
            (5, "RUN", 12, Decimal(1), Decimal(1), None, t(3)), (6, "RAISE", 12, None, None, Decimal(90000), t(2)),
            (7, "RUN", 77, Decimal(1), Decimal(1), None, t(1)),
        ], "seq long, call_type string, employee_id long, hra_pct decimal(7,4), bonus decimal(10,2), basic_salary decimal(10,2), called_at timestamp_ntz"),
    })
    issued = {r.payslip_id: (r.net_salary, r.deleted_by_seq) for r in payroll.payslips_issued(spark, scratch).collect()}
    assert issued == {1: (28600, None), 2: (64000, 4), 3: (72000, 4), 4: (72901, 6)}
    assert [r.payslip_id for r in payroll.payroll_batch(spark, scratch, out_dir=f"{scratch}/out").collect()] == [1]
    audit = payroll.salary_audit(spark, scratch).orderBy("audit_id").collect()
    assert [(a.old_basic_salary, a.new_basic_salary) for a in audit] == [(80000, 90000), (90000, 90000)]
    notices = payroll.payroll_reset_notices(spark, scratch).orderBy("seq").collect()
    assert [(n.seq, n.deleted_payslips) for n in notices] == [(4, 2), (6, 1)]
    outcomes = {r.seq: r.error_code for r in payroll.payroll_call_outcomes(spark, scratch).collect()}
    assert outcomes[7] == "NO_DATA_FOUND" and outcomes[1] is None
    report = payroll.department_salary_report(spark, scratch).orderBy("department_id", "line_no").collect()
    assert [r.line.split(" | ")[0].strip() for r in report if r.department_id == 7][6:-1] == ["Noor Vance"]


def test_sales_scenario(spark, scratch):
    # Made-up feed lines for the test.
    customers = [
        ("landing/customers/2024-03-01/c.json", i, f'{{"customer_id": {i}, "name": "C{i}", "country": "X"}}') for i in range(1, 6)
    ]
    products = [
        ("landing/products/2024-03-01/p.json", 1, '{"product_id": 10, "category": "A", "unit_price": 1}'),
        ("landing/products/2024-03-01/p.json", 2, '{"product_id": 20, "category": "B", "unit_price": 1}'),
    ]
    lines = [
        (100, 1, 10, 2, "4000.00", "2024-03-01"), (100, 1, 10, 1, "2000.00", "2024-03-01"),
        (101, 2, 20, 5, "1000.00", "2024-03-01"), (102, 3, 99, 1, "1000.00", "2024-03-02"),
        (103, 4, 20, 1, "999.99", "2024-03-02"), (104, "null", 20, 1, "50.00", "2024-03-02"),
    ]
    txns = [
        ("landing/transactions/2024-03-02/t.json", i + 1,
         f'{{"transaction_id": {a}, "customer_id": {b}, "product_id": {c}, "quantity": {d}, "unit_price": {e}, "transaction_date": "{f}"}}')
        for i, (a, b, c, d, e, f) in enumerate(lines)
    ] + [("landing/transactions/2024-03-02/t.json", 7, '{"transaction_id": 105, "custo')]
    schema = "file_name string, line_no long, raw_data string"
    write_tables(spark, scratch, {"customer_feed": (customers, schema), "product_feed": (products, schema), "txn_feed": (txns, schema)})
    fact = sales.fact_sales(spark, scratch).collect()
    assert sorted(r.customer_id for r in fact) == [1, 2, 4] and all(r.transaction_count == 1 for r in fact)
    daily = {r.sales_date.isoformat(): (r.daily_total, r.unique_customers, r.units_sold, r.avg_order_value)
             for r in sales.daily_sales(spark, scratch).collect()}
    assert daily["2024-03-02"] == (Decimal("999.99"), 1, 1, Decimal("999.99"))
    assert daily["2024-03-01"] == (Decimal("15000.00"), 2, 8, Decimal("7500.00"))
    top = {r.product_id: (r.total_quantity, r.total_sales) for r in sales.top_products(spark, scratch).collect()}
    assert top == {10: (3, Decimal("10000.00")), 20: (6, Decimal("5999.99"))}
    segs = {r.segment: r.customer_count for r in sales.customer_segments(spark, scratch).collect()}
    assert segs == {"VIP": 1, "Gold": 1, "Silver": 1, "Bronze": 1}
    dim = {r.customer_id: (r.lifetime_transactions, r.lifetime_value, r.last_purchase_date) for r in sales.dim_customers(spark, scratch).collect()}
    assert dim[5] == (0, None, None)
    checks = {r.check_name: r.row_count for r in sales.staging_validation(spark, scratch).collect()}
    assert checks == {"customers": 5, "transactions": 6, "transactions_null_customer": 1, "products": 2}
    bad = sales.feed_json_check(spark, scratch).collect()
    assert [(b.feed, b.line_no) for b in bad] == [("transactions", 7)]
    reasons = {r.transaction_id: r.reason for r in sales.unmatched_transaction_lines(spark, scratch).collect()}
    assert reasons == {102: "unknown_product", 104: "null_customer"}
    audit = sales.sales_full_refresh(spark, scratch, out_dir=f"{scratch}/wh")
    counts = {(a.stage_name, a.table_name): a.row_count for a in audit.collect()}
    assert counts == {("staging", "customers"): 5, ("staging", "transactions"): 6, ("staging", "products"): 2,
                      ("production", "fact_sales"): 3, ("production", "dim_customers"): 5}
    sales.sales_full_refresh(spark, scratch, out_dir=f"{scratch}/wh", catalog=True)
    assert spark.read.parquet(f"{scratch}/wh/audit/load_audit").count() == 10
    assert spark.table("production.fact_sales").count() == 3
    assert spark.read.parquet(f"{scratch}/wh/staging/customers").count() == 5
    assert spark.table("vw_daily_sales").count() == 2


def test_roster_refuses_repeats_and_overlong_values(spark):
    from ledgerloom.plans.roster import add_students, roster_lines

    # Made-up roster rows for the test.
    rows = spark.createDataFrame(
        [(1, "Tove", "GEO", Decimal(61)), (1, "Tove", "GEO", Decimal(61)), (2, "R" * 51, "ART", Decimal(47)),
         (2, "Sanna", "ART", Decimal(47)), (None, "Nobody", "LAW", Decimal(1)), (3, "Yuki", "Ü" * 16, Decimal(93)),
         (4, None, None, None)],
        "stu_id long, stu_name string, stu_dept string, marks decimal(10,2)",
    )
    stored, refused = add_students(rows, AS_OF)
    assert sorted(r.stu_id for r in stored.collect()) == [1, 2, 4]
    reasons = sorted((r.stu_id or 0, r.reason) for r in refused.collect())
    assert reasons == [(0, "NULL_KEY"), (1, "DUPLICATE_KEY"), (2, "NAME_TOO_LONG"), (3, "DEPT_TOO_LONG")]
    lines = {r.stu_id: r.line for r in roster_lines(stored).collect()}
    assert lines[1] == "1 | Tove | GEO | 61 | 05-MAR-2024"
    assert lines[4] == "4 |  |  |  | 05-MAR-2024"


def test_feed_files_read_as_numbered_lines(spark, scratch):
    import os

    from ledgerloom.plans.sales import staged_customers
    from ledgerloom.streaming.files import file_lines

    # Made-up landing files for the test.
    day = os.path.join(scratch, "landing", "customers", "2024-03-01")
    os.makedirs(day)
    with open(os.path.join(day, "customers_000001.json"), "w", encoding="utf-8") as fh:
        fh.write('{"customer_id": 1, "name": "Ann"}\n{"customer_id": "2", "name": "Bo"}\n{"customer_id": 3, "na\n')
    open(os.path.join(day, "customers_000002.json"), "w").close()
    lines = file_lines(spark, f"{scratch}/landing/customers/*/*.json", scratch)
    got = sorted((r.file_name, r.line_no) for r in lines.collect())
    assert got == [("landing/customers/2024-03-01/customers_000001.json", i) for i in (1, 2, 3)]
    staged = staged_customers(lines, AS_OF)
    assert sorted(r.customer_id for r in staged.collect()) == [1, 2]


def test_roster_job_refuses_ids_stored_by_an_earlier_load(spark, scratch):
    from ledgerloom.plans.roster import add_students_job

    # Made-up roster rows for the test.
    schema = "stu_id long, stu_name string, stu_dept string, marks decimal(10,2)"
    first = spark.createDataFrame([(1, "Tove", "GEO", Decimal(61))], schema)
    second = spark.createDataFrame([(1, "Sanna", "ART", Decimal(47)), (2, "Yuki", "LAW", Decimal(93))], schema)
    add_students_job(spark, first, AS_OF, scratch)
    stored = add_students_job(spark, second, AS_OF, scratch)
    assert [r.stu_id for r in stored.collect()] == [2]
    assert sorted(r.stu_id for r in spark.read.parquet(f"{scratch}/stu").collect()) == [1, 2]
    assert [(r.stu_id, r.reason) for r in spark.read.parquet(f"{scratch}/stu_refused").collect()] == [(1, "DUPLICATE_KEY")]
