"""Payroll: salary runs and raises replayed in call order.

A RUN of a known employee issues a payslip at the salary in force (the latest earlier raise,
else the master salary). A RAISE of a known employee sets the salary, deletes every payslip of
that employee issued so far, and is logged in the salary audit. Instead of replaying calls one
by one, each call learns the salary in force and the next raise from keyed running scans
(``neighbours``: the raise before and the raise after every call, in one pass), which stays
parallel even when one employee has most of the calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.context import resolve_actor, run_dir
from ledgerloom.functions.rules import AMOUNT, house_rent_allowance, net_salary, payroll_tax
from ledgerloom.functions.text import day_month_year, fit, lakh_grouped, pad_left, plain_number, text_or_empty
from ledgerloom.operators.numbering import dense_number
from ledgerloom.operators.scan import neighbours
from ledgerloom.plans.reports import assemble, header_lines, write_report_files
from ledgerloom.sources.runs import Run, start_run
from ledgerloom.sources.tables import append_numbered, read_table, store

RESET_NOTICE = "⚠ Payroll reset for Employee ID "


def known_calls(employees: DataFrame, calls: DataFrame) -> DataFrame:
    """Every call with ``known`` (the employee exists) and the master salary."""
    e = employees.select(
        "employee_id", F.col("basic_salary").alias("master_salary"), F.lit(True).alias("_known")
    )
    return calls.join(e, "employee_id", "left").withColumn(
        "known", F.coalesce(F.col("_known"), F.lit(False))
    ).drop("_known")


def replayed_calls(employees: DataFrame, calls: DataFrame) -> DataFrame:
    """RUN and RAISE calls of known employees with ``salary_in_force`` before the call and
    ``next_raise_seq``, the seq of the employee's first later raise."""
    c = known_calls(employees, calls).where(
        F.col("known") & F.col("call_type").isin("RUN", "RAISE")
    )
    is_raise = F.col("call_type") == "RAISE"
    raise_event = F.when(is_raise, F.struct(F.col("seq").alias("seq"), F.col("basic_salary").alias("s")))
    c = neighbours(c, "employee_id", "seq", raise_event, "_prior", "_next")
    c = c.withColumn("next_raise_seq", F.col("_next.seq")).drop("_next")
    return c.withColumn(
        "salary_in_force",
        F.when(F.col("_prior").isNotNull(), F.col("_prior.s")).otherwise(F.col("master_salary")),
    ).drop("_prior")


def issued_payslips(replayed: DataFrame, first_id: int = 1) -> DataFrame:
    """Every payslip the runs issue, with the raise that later deletes it."""
    runs = replayed.where(F.col("call_type") == "RUN")
    basic = F.col("salary_in_force")
    tax = payroll_tax(basic)
    hra = house_rent_allowance(basic, F.col("hra_pct"))
    slips = runs.select(
        "seq",
        "employee_id",
        F.col("called_at").alias("pay_date"),
        basic.cast("decimal(10,2)").alias("basic"),
        hra.alias("hra"),
        F.col("bonus").cast(AMOUNT).alias("bonus"),
        tax.alias("tax"),
        net_salary(basic, hra, F.col("bonus"), tax).alias("net_salary"),
        F.col("next_raise_seq").alias("deleted_by_seq"),
    )
    numbered = dense_number(slips, ["seq"], "payslip_id", start=first_id)
    return numbered.select(
        "payslip_id", "seq", "employee_id", "pay_date", "basic", "hra", "bonus", "tax",
        "net_salary", "deleted_by_seq",
    )


def surviving_payslips(issued: DataFrame) -> DataFrame:
    """Payslips that no later raise deleted."""
    return issued.where(F.col("deleted_by_seq").isNull()).select(
        "payslip_id", "employee_id", "pay_date", "hra", "bonus", "tax", "net_salary"
    )


def due_reruns(employees: DataFrame, calls: DataFrame, issued: DataFrame) -> DataFrame:
    """Employees whom a raise left without any payslip, with what repeating their last run would give.

    The repeated run has the percentage and bonus of the last one, and the salary after all raises."""
    last = issued.groupBy("employee_id").agg(
        F.max_by(F.struct("seq", "deleted_by_seq", "net_salary"), "seq").alias("last"), F.count_if(F.col("deleted_by_seq").isNull()).alias("surviving"))
    lost = last.where("surviving = 0").select(
        "employee_id", F.col("last.seq").alias("run_seq"), F.col("last.deleted_by_seq").alias("reset_seq"), F.col("last.net_salary").alias("old_net_salary"))
    terms = calls.select(F.col("seq").alias("run_seq"), "hra_pct", "bonus")
    now = employees_updated(employees, calls).select("employee_id", "basic_salary")
    basic, bonus = F.col("basic_salary"), F.col("bonus")
    hra, tax = house_rent_allowance(basic, F.col("hra_pct")), payroll_tax(basic)
    return lost.join(terms, "run_seq").join(now, "employee_id").select(
        "employee_id", "run_seq", "reset_seq", "old_net_salary", "basic_salary", hra.alias("hra"), bonus.cast(AMOUNT).alias("bonus"),
        tax.alias("tax"), net_salary(basic, hra, bonus, tax).alias("net_salary"))


def salary_changes(replayed: DataFrame, actor: str, first_id: int = 1) -> DataFrame:
    """One audit row per raise of a known employee: old and new salary, time and user."""
    raises = replayed.where(F.col("call_type") == "RAISE").select(
        "seq",
        "employee_id",
        F.col("salary_in_force").cast("decimal(10,2)").alias("old_basic_salary"),
        F.col("basic_salary").cast("decimal(10,2)").alias("new_basic_salary"),
        F.col("called_at").alias("change_date"),
        F.lit(actor).alias("changed_by"),
    )
    return dense_number(raises, ["seq"], "audit_id", start=first_id).select(
        "audit_id", "employee_id", "old_basic_salary", "new_basic_salary", "change_date", "changed_by"
    )


def reset_notices(replayed: DataFrame, issued: DataFrame) -> DataFrame:
    """One notice per raise of a known employee with how many payslips it deleted."""
    deleted = (
        issued.where(F.col("deleted_by_seq").isNotNull())
        .groupBy(F.col("deleted_by_seq").alias("seq"))
        .agg(F.count(F.lit(1)).alias("deleted_payslips"))
    )
    raises = replayed.where(F.col("call_type") == "RAISE").select("seq", "employee_id")
    return raises.join(deleted, "seq", "left").select(
        "seq",
        "employee_id",
        F.coalesce(F.col("deleted_payslips"), F.lit(0)).cast("bigint").alias("deleted_payslips"),
        F.concat(F.lit(RESET_NOTICE), F.col("employee_id").cast("string")).alias("message"),
    )


def employees_updated(employees: DataFrame, calls: DataFrame) -> DataFrame:
    """Employees with the salary of their last raise (by seq) and their raise count.
    The last raise per employee is aggregated map-side, so a hot employee costs nothing extra.
    Raises of earlier runs count too where the employees carry them as ``raises_before``."""
    before = F.col("raises_before") if "raises_before" in employees.columns else F.lit(0)
    last = (
        calls.where((F.col("call_type") == "RAISE") & F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.max_by(F.struct(F.col("basic_salary").alias("s")), F.col("seq")).alias("_last"),
            F.count(F.lit(1)).alias("raise_count"),
        )
    )
    return employees.join(last, "employee_id", "left").select(
        "employee_id",
        "first_name",
        "last_name",
        "department_id",
        "hire_date",
        F.when(F.col("_last").isNotNull(), F.col("_last.s")).otherwise(F.col("basic_salary"))
        .cast("decimal(10,2)").alias("basic_salary"),
        (F.coalesce(F.col("raise_count"), F.lit(0)) + before).cast("bigint").alias("raise_count"),
    )


def call_outcomes(employees: DataFrame, calls: DataFrame) -> DataFrame:
    """accepted / refused / no_change for every call; refused calls carry NO_DATA_FOUND."""
    c = known_calls(employees, calls)
    status = (
        F.when(F.col("call_type").isin("RUN", "RAISE") & F.col("known"), "accepted")
        .when((F.col("call_type") == "RUN") & ~F.col("known"), "refused")
        .otherwise("no_change")
    )
    return c.select("seq", "call_type", "employee_id", status.alias("status")).withColumn(
        "error_code", F.when(F.col("status") == "refused", F.lit("NO_DATA_FOUND"))
    )


def call_messages(replayed: DataFrame, issued: DataFrame) -> DataFrame:
    """The confirmation and reset lines that the calls print, by seq."""
    confirmations = issued.select(
        "seq",
        F.concat(
            F.lit("✔ Salary calculated for Employee ID "),
            F.col("employee_id").cast("string"),
            F.lit(" | Net Salary: ₹"),
            text_or_empty(plain_number(F.col("net_salary"))),
        ).alias("message"),
    )
    resets = replayed.where(F.col("call_type") == "RAISE").select(
        "seq", F.concat(F.lit(RESET_NOTICE), F.col("employee_id").cast("string")).alias("message")
    )
    return confirmations.unionByName(resets).orderBy("seq")


def department_month_totals(departments: DataFrame, employees: DataFrame, survivors: DataFrame) -> DataFrame:
    """Per department and pay month: surviving payslips, total net salary and total tax.
    Payslips are summed per (employee, month) map-side before the join to departments."""
    per_emp = survivors.groupBy("employee_id", F.date_trunc("month", "pay_date").alias("pay_month")).agg(
        F.count(F.lit(1)).alias("payslips"), F.sum("net_salary").alias("net"), F.sum("tax").alias("tax"),
    )
    e = employees.select("employee_id", "department_id").join(
        departments.select("department_id", "department_name"), "department_id", "inner"
    )
    return per_emp.join(e, "employee_id", "inner").groupBy("department_id", "department_name", "pay_month").agg(
        F.sum("payslips").cast("bigint").alias("payslips"),
        F.sum("net").cast("decimal(38,8)").alias("total_net_salary"),
        F.sum("tax").cast("decimal(38,8)").alias("total_tax"),
    )


def net_for_report(net: Column) -> Column:
    """Net pay rounded to whole units with Indian grouping, right-aligned in 15 characters;
    ten '#' when over 9,999,999; nothing at all for NULL."""
    whole = F.round(net, 0)
    text = F.when(F.abs(whole) > 9999999, F.lit("#" * 10)).otherwise(lakh_grouped(net, 0))
    return F.when(net.isNull(), F.lit("")).otherwise(pad_left(text, 15))


def department_lines(departments: DataFrame, employees: DataFrame, survivors: DataFrame) -> DataFrame:
    """Every department's salary report as numbered lines."""
    title = F.concat(F.lit("DEPARTMENT SALARY REPORT : "), F.col("department_name"))
    headings = "EMPLOYEE".ljust(25) + " | " + "NET SALARY".rjust(15) + " | DATE"
    dashes = "-" * 25 + "-+-" + "-" * 15 + "-+-" + "-" * 10
    parents = departments.select("department_id", "department_name").withColumn(
        "_h", header_lines(46, title, headings, dashes)
    )
    e = employees.select("employee_id", "department_id", "first_name", "last_name")
    body = survivors.join(e, "employee_id", "inner").where(F.col("department_id").isNotNull())
    name = F.concat(text_or_empty(F.col("first_name")), F.lit(" "), text_or_empty(F.col("last_name")))
    line = F.concat(
        fit(name, 25),
        F.lit(" | "),
        net_for_report(F.col("net_salary")),
        F.lit(" | "),
        text_or_empty(day_month_year(F.col("pay_date"))),
    )
    body = body.select("department_id", "pay_date", "payslip_id", line.alias("line"))
    return assemble(
        parents, "department_id", F.col("_h"), body,
        [F.col("pay_date").asc_nulls_last(), F.col("payslip_id")], 46,
    )


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "employees"), read_table(spark, root, "payroll_calls")


def _issued(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    employees, calls = _inputs(spark, root)
    replayed = replayed_calls(employees, calls).checkpoint(eager=True)
    return replayed, issued_payslips(replayed)


def payroll_tax_report(spark: SparkSession, root: str) -> DataFrame:
    """Tax on every employee's stored basic salary."""
    e = read_table(spark, root, "employees")
    return e.select("employee_id", "basic_salary", payroll_tax(F.col("basic_salary")).alias("tax"))


def payslips_issued(spark: SparkSession, root: str) -> DataFrame:
    """Every payslip issued, including deleted ones, with the deleting raise."""
    return _issued(spark, root)[1]


def payroll_reruns(spark: SparkSession, root: str) -> DataFrame:
    """Salary runs to repeat, because a later raise deleted all payslips of the employee."""
    employees, calls = _inputs(spark, root)
    return due_reruns(employees, calls, issued_payslips(replayed_calls(employees, calls)))


def salary_audit(spark: SparkSession, root: str, actor="default", out_dir: str | None = None) -> DataFrame:
    """Salary audit rows of all raises of known employees, appended to the audit table."""
    employees, calls = _inputs(spark, root)
    replayed, who = replayed_calls(employees, calls), resolve_actor(spark, actor)
    path = f"{run_dir(spark, 'payroll', out_dir)}/salary_audit"
    return append_numbered(spark, path, "audit_id", lambda first: salary_changes(replayed, who, first))


def payroll_reset_notices(spark: SparkSession, root: str) -> DataFrame:
    """Reset notices with the number of payslips each raise deleted."""
    replayed, issued = _issued(spark, root)
    return reset_notices(replayed, issued)


def employees_after_raises(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The employee master after the raises, written as a new snapshot."""
    return store(employees_updated(*_inputs(spark, root)), run_dir(spark, "payroll", out_dir), "employees")


def payroll_call_outcomes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every payroll call; refused calls go to a reject table."""
    base = run_dir(spark, "payroll", out_dir)
    outcomes = store(call_outcomes(*_inputs(spark, root)), base, "call_outcomes")
    store(outcomes.where(F.col("status") == "refused"), base, "refused_calls")
    return outcomes


def payroll_messages(spark: SparkSession, root: str) -> DataFrame:
    """Confirmation and reset messages in call order."""
    replayed, issued = _issued(spark, root)
    return call_messages(replayed, issued)


def department_payroll_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payroll cost per department from the surviving payslips."""
    employees, _ = _inputs(spark, root)
    _, issued = _issued(spark, root)
    return department_month_totals(read_table(spark, root, "departments"), employees, surviving_payslips(issued))


def department_report_lines(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Salary report lines of every department, stored in ``folder``."""
    employees, _ = _inputs(spark, root)
    _, issued = _issued(spark, root)
    lines = department_lines(read_table(spark, root, "departments"), employees, surviving_payslips(issued))
    return store(lines, folder, "department_report_lines")


def department_salary_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Salary report lines of every department, each report also written as one text file."""
    base = run_dir(spark, "payroll", out_dir)
    lines = department_report_lines(spark, root, base)
    write_report_files(lines, "department_id", f"{base}/department_reports")
    return lines


def carried_employees(employees: DataFrame, run: Run) -> DataFrame:
    """``employees`` with the salaries and raise counts that the run before left, if there was one."""
    last = run.earlier("employees", only_last=True)
    if last is None:
        return employees
    known = last.select("employee_id", F.struct("basic_salary", "raise_count").alias("_last"))
    salary = F.when(F.col("_last").isNotNull(), F.col("_last.basic_salary")).otherwise(F.col("basic_salary"))
    return employees.join(known, "employee_id", "left").withColumns(
        {"basic_salary": salary, "raises_before": F.coalesce("_last.raise_count", F.lit(0))}).drop("_last")


def payslips_before(run: Run) -> DataFrame | None:
    """The payslips of all earlier runs that no raise has deleted since."""
    slips = run.earlier("salary_details")
    return None if slips is None else slips.join(run.earlier("deleted_payslips"), "payslip_id", "left_anti").drop("run_no")


def stored_payslips(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The payslips that stand after all finished runs in ``out_dir``, or None before the first."""
    return payslips_before(start_run(spark, out_dir))


def replay_calls(
    spark: SparkSession, employees: DataFrame, calls: DataFrame, actor="default", out_dir: str | None = None, run_no: int | None = None
) -> DataFrame:
    """Replay a batch of calls and write payslips, salary audit, reset notices and confirmations,
    the updated employees and the refused calls. A further batch into the same ``out_dir`` is its
    next run (``sources.runs``): it starts from the salaries that the last one left, goes on with the
    ids, and its raises also delete stored payslips (read them with ``stored_payslips``). Returns
    this batch's surviving payslips."""
    run = start_run(spark, run_dir(spark, "payroll", out_dir), run_no)
    employees = carried_employees(employees, run)
    replayed = run.put(replayed_calls(employees, calls), "replayed")
    issued = run.put(issued_payslips(replayed, run.first_id), "payslips_issued")
    survivors = run.put(surviving_payslips(issued), "salary_details")

    before = payslips_before(run)
    if before is None:
        before = survivors.limit(0)
    raised = replayed.where(F.col("call_type") == "RAISE").groupBy("employee_id").agg(F.min("seq").alias("deleted_by_seq"))
    deleted = run.put(before.select("payslip_id", "employee_id").join(raised, "employee_id").select("payslip_id", "deleted_by_seq"), "deleted_payslips")

    audit = run.put(salary_changes(replayed, resolve_actor(spark, actor), run.first_audit_id), "salary_audit")
    run.put(reset_notices(replayed, issued.select("deleted_by_seq").unionByName(deleted.select("deleted_by_seq"))), "reset_notices")
    run.put(call_messages(replayed, issued), "messages")
    run.put(employees_updated(employees, calls), "employees")
    run.put(call_outcomes(employees, calls).where(F.col("status") == "refused"), "refused_calls")
    run.finish(calls.count(), issued, "payslip_id", audit, removed=deleted.count() + issued.count() - survivors.count())
    return survivors


def payroll_batch(spark: SparkSession, root: str, actor="default", out_dir: str | None = None) -> DataFrame:
    """Replay all calls and write every output. Returns the surviving payslips."""
    return replay_calls(spark, *_inputs(spark, root), actor=actor, out_dir=out_dir)
