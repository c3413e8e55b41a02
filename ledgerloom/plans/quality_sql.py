"""Reference SQL (DuckDB dialect) for the data-quality jobs."""

ORPHAN_KEYS_SQL = """
SELECT 'employees' AS child_table, 'department_id' AS fk_column, employee_id AS child_key, department_id AS fk_value
FROM employees WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
UNION ALL SELECT 'stock_products', 'category_id', product_id, category_id FROM stock_products
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM stock_categories)
UNION ALL SELECT 'stock_moves', 'product_id', seq, product_id FROM stock_moves
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stock_products)
UNION ALL SELECT 'payroll_calls', 'employee_id', seq, employee_id FROM payroll_calls
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees)
UNION ALL SELECT 'exam_calls', 'student_id', seq, student_id FROM exam_calls
WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students)
UNION ALL SELECT 'exam_calls', 'subject_id', seq, subject_id FROM exam_calls
WHERE subject_id IS NOT NULL AND subject_id NOT IN (SELECT subject_id FROM subjects)
"""

COLUMN_BOUNDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {k} AS row_key, octet_length(encode({c})) AS byte_length "
    f"FROM {t} WHERE octet_length(encode({c})) > 50"
    for t, k, c in [
        ("employees", "employee_id", "first_name"), ("employees", "employee_id", "last_name"),
        ("students", "student_id", "first_name"), ("students", "student_id", "last_name"),
        ("stock_products", "product_id", "product_name"), ("departments", "department_id", "department_name"),
        ("stock_categories", "category_id", "category_name"), ("subjects", "subject_id", "subject_name"),
    ]
)


def _key_sql(table: str, col: str, empty_is_null: bool) -> str:
    missing = f"({col} IS NULL OR CAST({col} AS VARCHAR) = '')" if empty_is_null else f"{col} IS NULL"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'not_null' AS rule, CAST(NULL AS VARCHAR) AS value, "
        f"count(*) AS rows FROM {table} WHERE {missing} HAVING count(*) > 0 "
        f"UNION ALL SELECT '{table}', '{col}', 'unique', CAST({col} AS VARCHAR), count(*) FROM {table} "
        f"WHERE NOT {missing} GROUP BY {col} HAVING count(*) > 1"
    )


MASTER_KEYS_SQL = " UNION ALL ".join(
    _key_sql(t, c, e)
    for t, c, e in [
        ("departments", "department_id", False), ("departments", "department_name", True),
        ("employees", "employee_id", False), ("stock_categories", "category_id", False),
        ("stock_categories", "category_name", True), ("stock_products", "product_id", False),
        ("subjects", "subject_id", False), ("subjects", "subject_name", True), ("students", "student_id", False),
    ]
)
