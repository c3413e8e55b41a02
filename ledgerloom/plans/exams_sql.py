"""Reference SQL (DuckDB dialect) stating what the examination queries return."""

_GRADE = """CASE
  WHEN max_marks > 0 AND marks * 100 >= max_marks * 90 THEN 'A+'
  WHEN max_marks > 0 AND marks * 100 >= max_marks * 80 THEN 'A'
  WHEN max_marks > 0 AND marks * 100 >= max_marks * 70 THEN 'B'
  WHEN max_marks > 0 AND marks * 100 >= max_marks * 60 THEN 'C'
  WHEN max_marks > 0 AND marks * 100 >= max_marks * 50 THEN 'D'
  WHEN max_marks > 0 AND marks * 100 >= max_marks * 40 THEN 'E'
  ELSE 'F' END"""

_DECIDED = f"""
WITH r AS (
  SELECT c.seq, c.student_id, c.subject_id, c.marks, c.exam_at, s.max_marks,
    CASE WHEN s.subject_id IS NULL THEN 'NO_DATA_FOUND'
         WHEN c.marks < 0 OR c.marks > s.max_marks THEN '-20010'
         WHEN c.marks = 0 AND s.max_marks = 0 THEN 'ZERO_DIVIDE'
         WHEN c.student_id IS NOT NULL AND st.student_id IS NULL THEN 'FK_VIOLATION' END AS error_code
  FROM exam_calls c LEFT JOIN subjects s ON c.subject_id = s.subject_id
  LEFT JOIN students st ON c.student_id = st.student_id
  WHERE c.call_type = 'RESULT'),
d AS (
  SELECT *, CASE WHEN error_code IS NULL THEN 'accepted' ELSE 'refused' END AS status,
    CASE WHEN error_code IS NULL THEN {_GRADE} END AS grade,
    CASE WHEN error_code IS NULL THEN row_number() OVER (PARTITION BY error_code IS NULL ORDER BY seq) END AS result_id
  FROM r),
corr AS (
  SELECT c.seq, c.target_seq, c.marks, c.exam_at, d.result_id, d.student_id, d.subject_id,
    coalesce(lag({{'m': c.marks}}) OVER (PARTITION BY c.target_seq ORDER BY c.seq), {{'m': d.marks}}).m AS old_marks
  FROM exam_calls c JOIN d ON c.target_seq = d.seq AND d.status = 'accepted' AND c.seq > d.seq
  WHERE c.call_type = 'CORRECT'),
fin AS (
  SELECT d.result_id, d.seq, d.student_id, d.subject_id, d.exam_at AS exam_date,
    CAST(coalesce((SELECT arg_max({{'m': marks}}, seq) FROM corr WHERE corr.target_seq = d.seq), {{'m': d.marks}}).m AS DECIMAL(10,2)) AS marks_obtained,
    d.grade
  FROM d WHERE d.status = 'accepted')
"""

def decided_over(calls: str) -> str:
    """The decided-results prelude over another calls relation."""
    return _DECIDED.replace("FROM exam_calls c", f"FROM {calls} c")


RECORD_RESULTS_SQL = _DECIDED + "SELECT seq, status, error_code, result_id, grade FROM d"

EXAM_RESULTS_SQL = _DECIDED + "SELECT * FROM fin"

MARKS_AUDIT_SQL = _DECIDED + """
SELECT row_number() OVER (ORDER BY seq) AS audit_id, seq, result_id, student_id, subject_id,
  CAST(old_marks AS DECIMAL(10,2)) AS old_marks, CAST(marks AS DECIMAL(10,2)) AS new_marks,
  exam_at AS change_date, 'tester' AS changed_by
FROM corr
"""

FAILURE_NOTICES_SQL = _DECIDED + """
SELECT seq, result_id, student_id, subject_id,
  '⚠ Student ID ' || coalesce(CAST(student_id AS VARCHAR), '') || ' has failed in Subject ID ' || coalesce(CAST(subject_id AS VARCHAR), '') AS message
FROM d WHERE status = 'accepted' AND grade = 'F'
"""

EXAM_MESSAGES_SQL = _DECIDED + """
SELECT seq, CAST(1 AS BIGINT) AS line_no,
  '⚠ Student ID ' || coalesce(CAST(student_id AS VARCHAR), '') || ' has failed in Subject ID ' || coalesce(CAST(subject_id AS VARCHAR), '') AS message
FROM d WHERE status = 'accepted' AND grade = 'F'
UNION ALL
SELECT seq, CASE WHEN grade = 'F' THEN 2 ELSE 1 END,
  '✔ Result recorded for Student ID ' || coalesce(CAST(student_id AS VARCHAR), '') || ' in Subject ID ' || coalesce(CAST(subject_id AS VARCHAR), '') || ' | Grade: ' || grade
FROM d WHERE status = 'accepted'
"""

EXAM_GRADE_SQL = f"""
SELECT c.seq, c.marks, s.max_marks, {_GRADE} AS grade
FROM exam_calls c JOIN subjects s ON c.subject_id = s.subject_id
WHERE c.call_type = 'RESULT' AND s.max_marks IS DISTINCT FROM 0
"""

CORRECTION_OUTCOMES_SQL = _DECIDED + """, o AS (
  SELECT c.seq, c.target_seq,
    CASE WHEN t.seq IS NULL THEN 'no_target' WHEN t.call_type <> 'RESULT' THEN 'target_not_result'
         WHEN d.status = 'refused' THEN 'target_refused' WHEN c.target_seq >= c.seq THEN 'target_later' END AS reason
  FROM exam_calls c LEFT JOIN exam_calls t ON t.seq = c.target_seq LEFT JOIN d ON d.seq = c.target_seq
  WHERE c.call_type = 'CORRECT')
SELECT seq, target_seq, CASE WHEN reason IS NULL THEN 'applied' ELSE 'ignored' END AS status, reason FROM o
"""

GRADE_DISTRIBUTION_SQL = _DECIDED + """, g AS (
  SELECT subject_id, grade, count(*) AS result_count, sum(marks_obtained) AS s, count(marks_obtained) AS n,
    min(marks_obtained) AS min_marks, max(marks_obtained) AS max_marks
  FROM fin GROUP BY subject_id, grade)
SELECT g.subject_id, sj.subject_name, g.grade, g.result_count,
  CAST(CASE WHEN n <> 0 THEN CAST(sign(CAST(s * 100 AS HUGEINT)) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(38,2)) AS avg_marks,
  g.min_marks, g.max_marks
FROM g LEFT JOIN subjects sj ON g.subject_id = sj.subject_id
"""

MERIT_LIST_SQL = f"""
WITH best AS (SELECT student_id, subject_id, max(marks_obtained) AS best FROM ({EXAM_RESULTS_SQL})
  WHERE student_id IS NOT NULL AND marks_obtained IS NOT NULL GROUP BY ALL)
SELECT student_id, count(*) AS subject_count, CAST(sum(best) AS DECIMAL(20,2)) AS total_marks,
  rank() OVER (ORDER BY sum(best) DESC) AS merit_rank
FROM best GROUP BY student_id
"""

STALE_GRADES_SQL = _DECIDED + f"""
SELECT result_id, student_id, subject_id, marks_obtained, grade, due_grade,
  CASE WHEN due_grade = 'F' THEN 'missing' WHEN grade = 'F' THEN 'unfounded' END AS notice_error
FROM (
  SELECT *, {_GRADE} AS due_grade
  FROM (SELECT fin.*, marks_obtained AS marks, max_marks FROM fin JOIN subjects USING (subject_id) WHERE max_marks IS DISTINCT FROM 0))
WHERE grade <> due_grade
"""
