"""Reference SQL (DuckDB dialect) for record keeping in four runs, over the landed tables."""

from ledgerloom.plans.exams_sql import EXAM_RESULTS_SQL, MARKS_AUDIT_SQL
from ledgerloom.plans.inventory_sql import MOVEMENT_LOG_SQL
from ledgerloom.plans.payroll_sql import PAYSLIPS_ISSUED_SQL


def _runs(name: str, recorded: str, audited: str) -> str:
    """``recorded`` has seq, id and the seq that removed the row; ``audited`` has seq."""
    return f"""
SELECT '{name}' AS log_name, run_no, calls, count(r.id) FILTER (r.own = run_no) AS recorded,
  min(r.id) FILTER (r.own = run_no) AS first_id, max(r.id) FILTER (r.own = run_no) AS last_id,
  (SELECT count(*) FROM ({audited}) a JOIN {name}_runs n USING (seq) WHERE n.run_no = k.run_no) AS audit_rows,
  count(r.id) FILTER (r.own <= run_no AND coalesce(r.gone, 99) > run_no) AS stored_rows
FROM (SELECT run_no, count(*) AS calls FROM {name}_runs GROUP BY run_no) k
LEFT JOIN (SELECT x.id, n.run_no AS own, g.run_no AS gone FROM ({recorded}) x JOIN {name}_runs n USING (seq) LEFT JOIN {name}_runs g ON g.seq = x.removed) r ON true
GROUP BY run_no, calls"""


RECORD_KEEPING_RUNS_SQL = f"""
WITH payroll_runs AS (SELECT seq, ntile(4) OVER (ORDER BY seq) AS run_no FROM payroll_calls),
stock_runs AS (SELECT seq, ntile(4) OVER (ORDER BY seq) AS run_no FROM stock_moves),
exams_runs AS (SELECT seq, ntile(4) OVER (ORDER BY seq) AS run_no FROM exam_calls)
{_runs("payroll", f"SELECT seq, payslip_id AS id, deleted_by_seq AS removed FROM ({PAYSLIPS_ISSUED_SQL})",
       "SELECT seq FROM payroll_calls JOIN employees USING (employee_id) WHERE call_type = 'RAISE'")}
UNION ALL
{_runs("stock", f"SELECT seq, movement_id AS id, NULL::BIGINT AS removed FROM ({MOVEMENT_LOG_SQL})", f"SELECT seq FROM ({MOVEMENT_LOG_SQL})")}
UNION ALL
{_runs("exams", f"SELECT seq, result_id AS id, NULL::BIGINT AS removed FROM ({EXAM_RESULTS_SQL})", f"SELECT seq FROM ({MARKS_AUDIT_SQL})")}
"""
