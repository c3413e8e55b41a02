"""Reference SQL (DuckDB dialect) stating what the payroll queries return."""

_REPLAYED = """
WITH k AS (
  SELECT c.*, e.basic_salary AS master_salary FROM payroll_calls c JOIN employees e USING (employee_id)
  WHERE c.call_type IN ('RUN', 'RAISE')),
r AS (
  SELECT *,
    last_value(CASE WHEN call_type = 'RAISE' THEN {'s': basic_salary} END IGNORE NULLS)
      OVER (PARTITION BY employee_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
    first_value(CASE WHEN call_type = 'RAISE' THEN seq END IGNORE NULLS)
      OVER (PARTITION BY employee_id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_raise_seq
  FROM k),
f AS (SELECT *, CASE WHEN prior IS NOT NULL THEN prior.s ELSE master_salary END AS sal FROM r),
slips AS (
  SELECT row_number() OVER (ORDER BY seq) AS payslip_id, seq, employee_id, called_at AS pay_date,
    CAST(sal AS DECIMAL(10,2)) AS basic,
    CAST(sal * hra_pct * 0.01 AS DECIMAL(20,8)) AS hra,
    CAST(bonus AS DECIMAL(20,8)) AS bonus,
    CAST(CASE WHEN sal <= 50000 THEN sal * 0.10 WHEN sal IS NOT NULL THEN sal * 0.20 END AS DECIMAL(20,8)) AS tax,
    next_raise_seq AS deleted_by_seq
  FROM f WHERE call_type = 'RUN'),
issued AS (
  SELECT payslip_id, seq, employee_id, pay_date, basic, hra, bonus, tax,
    CAST(CAST(basic AS DECIMAL(20,8)) + hra + bonus - tax AS DECIMAL(20,8)) AS net_salary, deleted_by_seq
  FROM slips)
"""

PAYSLIPS_ISSUED_SQL = _REPLAYED + "SELECT * FROM issued"

SURVIVING_PAYSLIPS_SQL = _REPLAYED + """
SELECT payslip_id, employee_id, pay_date, hra, bonus, tax, net_salary FROM issued WHERE deleted_by_seq IS NULL
"""

SALARY_AUDIT_SQL = _REPLAYED + """
SELECT row_number() OVER (ORDER BY seq) AS audit_id, employee_id,
  CAST(sal AS DECIMAL(10,2)) AS old_basic_salary, CAST(basic_salary AS DECIMAL(10,2)) AS new_basic_salary,
  called_at AS change_date, 'tester' AS changed_by
FROM f WHERE call_type = 'RAISE'
"""

RESET_NOTICES_SQL = _REPLAYED + """
SELECT f.seq, f.employee_id,
  (SELECT count(*) FROM issued i WHERE i.deleted_by_seq = f.seq) AS deleted_payslips,
  '⚠ Payroll reset for Employee ID ' || f.employee_id AS message
FROM f WHERE call_type = 'RAISE'
"""

EMPLOYEES_AFTER_RAISES_SQL = """
WITH r AS (
  SELECT employee_id, arg_max({'s': basic_salary}, seq) AS last, count(*) AS raise_count
  FROM payroll_calls WHERE call_type = 'RAISE' AND employee_id IS NOT NULL GROUP BY employee_id)
SELECT e.employee_id, e.first_name, e.last_name, e.department_id, e.hire_date,
  CAST(CASE WHEN r.last IS NOT NULL THEN r.last.s ELSE e.basic_salary END AS DECIMAL(10,2)) AS basic_salary,
  coalesce(r.raise_count, 0) AS raise_count
FROM employees e LEFT JOIN r USING (employee_id)
"""

CALL_OUTCOMES_SQL = """
SELECT c.seq, c.call_type, c.employee_id,
  CASE WHEN c.call_type IN ('RUN', 'RAISE') AND e.employee_id IS NOT NULL THEN 'accepted'
       WHEN c.call_type = 'RUN' THEN 'refused' ELSE 'no_change' END AS status,
  CASE WHEN c.call_type = 'RUN' AND e.employee_id IS NULL THEN 'NO_DATA_FOUND' END AS error_code
FROM payroll_calls c LEFT JOIN employees e USING (employee_id)
"""

PAYROLL_TAX_SQL = """
SELECT employee_id, basic_salary,
  CAST(CASE WHEN basic_salary <= 50000 THEN basic_salary * 0.10
            WHEN basic_salary IS NOT NULL THEN basic_salary * 0.20 END AS DECIMAL(20,8)) AS tax
FROM employees
"""

DEPARTMENT_MONTH_TOTALS_SQL = _REPLAYED + """
SELECT e.department_id, d.department_name, date_trunc('month', i.pay_date) AS pay_month,
  count(*) AS payslips, CAST(sum(i.net_salary) AS DECIMAL(38,8)) AS total_net_salary,
  CAST(sum(i.tax) AS DECIMAL(38,8)) AS total_tax
FROM issued i JOIN employees e ON i.employee_id = e.employee_id JOIN departments d ON e.department_id = d.department_id
WHERE i.deleted_by_seq IS NULL
GROUP BY ALL
"""

PAYROLL_MESSAGES_SQL = _REPLAYED + """
SELECT seq, '✔ Salary calculated for Employee ID ' || employee_id || ' | Net Salary: ₹' ||
  coalesce(regexp_replace(regexp_replace(CAST(net_salary AS VARCHAR), '0+$', ''), '\\.$', ''), '') AS message
FROM issued
UNION ALL
SELECT seq, '⚠ Payroll reset for Employee ID ' || employee_id FROM f WHERE call_type = 'RAISE'
"""

PAYROLL_RERUNS_SQL = _REPLAYED + """,
lost AS (
  SELECT employee_id, max(seq) AS run_seq FROM issued GROUP BY employee_id HAVING count(*) = count(deleted_by_seq)),
raised AS (
  SELECT employee_id, arg_max({'s': basic_salary}, seq) AS last FROM payroll_calls WHERE call_type = 'RAISE' GROUP BY employee_id),
again AS (
  SELECT lost.employee_id, run_seq, i.deleted_by_seq AS reset_seq, i.net_salary AS old_net_salary, raised.last.s AS basic_salary,
    CAST(raised.last.s * c.hra_pct * 0.01 AS DECIMAL(20,8)) AS hra, CAST(c.bonus AS DECIMAL(20,8)) AS bonus,
    CAST(CASE WHEN raised.last.s <= 50000 THEN raised.last.s * 0.10 ELSE raised.last.s * 0.20 END AS DECIMAL(20,8)) AS tax
  FROM lost JOIN issued i ON i.seq = run_seq JOIN payroll_calls c ON c.seq = run_seq JOIN raised ON raised.employee_id = lost.employee_id)
SELECT *, CAST(CAST(basic_salary AS DECIMAL(20,8)) + hra + bonus - tax AS DECIMAL(20,8)) AS net_salary FROM again
"""
