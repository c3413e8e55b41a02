"""Reference SQL (DuckDB dialect) for the sales analyses, over the landed tables."""

from ledgerloom.plans.sales_sql import SALES_FACT_SQL, STAGED_CUSTOMERS_SQL, STAGED_TRANSACTIONS_SQL, UNMATCHED_LINES_SQL

CUSTOMER_HISTORY_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_name, line_no) AS place FROM ({STAGED_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL),
b AS (SELECT r.*, sum(CASE WHEN p.place IS NULL OR (r.name, r.email, r.country, r.created_at) IS DISTINCT FROM (p.name, p.email, p.country, p.created_at) THEN 1 ELSE 0 END)
    OVER (PARTITION BY r.customer_id ORDER BY r.place) AS version_no
  FROM r LEFT JOIN r AS p ON r.customer_id = p.customer_id AND r.place = p.place + 1),
v AS (SELECT customer_id, version_no, arg_min(struct_pack(a := name, b := email, c := country, d := created_at, e := file_name, f := line_no), place) AS w, count(*) AS deliveries FROM b GROUP BY ALL),
d AS (SELECT *, list_filter(list_transform(list_slice(string_split(w.e, '/'), 1, len(string_split(w.e, '/')) - 1),
    lambda x: CASE WHEN regexp_full_match(x, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(x AS DATE) END), lambda x: x IS NOT NULL)[1] AS valid_from FROM v)
SELECT customer_id, CAST(version_no AS BIGINT) AS version_no, w.a AS name, w.b AS email, w.c AS country, w.d AS created_at, w.e AS from_file, w.f AS from_line, deliveries, valid_from,
  lead(valid_from) OVER o AS valid_until, lead(version_no) OVER o IS NULL AS is_current
FROM d WINDOW o AS (PARTITION BY customer_id ORDER BY version_no)
"""

CUSTOMER_RETENTION_SQL = f"""
WITH t AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM ({STAGED_TRANSACTIONS_SQL})
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM t),
s AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM c GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_later, cohort_size, count(*) AS active_customers, count(*) / cohort_size AS retention
FROM c JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

PRODUCT_PAIRS_SQL = f"""
WITH i AS (SELECT DISTINCT transaction_id, product_id FROM ({STAGED_TRANSACTIONS_SQL}) WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM i GROUP BY ALL),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together FROM i a JOIN i b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, together, a.n AS count_a, b.n AS count_b,
  CAST(together AS DOUBLE) * (SELECT count(DISTINCT transaction_id) FROM i) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b
"""

_KEYS = """
SELECT '{feed}' AS feed, key_name, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS value_type,
  count(*) AS line_count, min(file_name) AS first_file, max(file_name) AS last_file
FROM (SELECT file_name, key_name, json_type(json_extract(raw_data, '$."' || key_name || '"')) AS t
  FROM (SELECT file_name, raw_data, unnest(json_keys(raw_data)) AS key_name FROM {table}
    WHERE coalesce(CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'OBJECT' END, false)))
GROUP BY ALL"""
FEED_KEYS_SQL = " UNION ALL ".join(
    _KEYS.format(feed=feed, table=table) for feed, table in (("customers", "customer_feed"), ("transactions", "txn_feed"), ("products", "product_feed")))

SALES_RECONCILIATION_SQL = f"""
WITH t AS (SELECT file_name, line_no, CAST(date_trunc('month', transaction_date) AS DATE) AS month, coalesce(transaction_total, 0) AS total FROM ({STAGED_TRANSACTIONS_SQL})),
staged AS (SELECT month, count(*) AS line_count, sum(total) AS total FROM t GROUP BY ALL),
lost AS (SELECT month, sum(total) AS total FROM (SELECT DISTINCT file_name, line_no FROM ({UNMATCHED_LINES_SQL})) JOIN t USING (file_name, line_no) GROUP BY ALL),
fact AS (SELECT CAST(date_trunc('month', sales_date) AS DATE) AS month, sum(total_sales) AS total FROM ({SALES_FACT_SQL}) GROUP BY ALL),
texts AS (SELECT raw_data, min(file_name) AS file_name, arg_min(line_no, file_name) AS line_no, count(*) - 1 AS more FROM txn_feed GROUP BY ALL),
again AS (SELECT month, sum(total * more) AS total FROM (SELECT DISTINCT * FROM t) JOIN texts USING (file_name, line_no) GROUP BY ALL)
SELECT s.month, line_count, CAST(s.total AS DECIMAL(38,2)) AS staged_total, CAST(coalesce(l.total, 0) AS DECIMAL(38,2)) AS dropped_total,
  CAST(coalesce(f.total, 0) - s.total + coalesce(l.total, 0) AS DECIMAL(38,2)) AS multiplied_total,
  CAST(coalesce(f.total, 0) AS DECIMAL(38,2)) AS fact_total, CAST(coalesce(a.total, 0) AS DECIMAL(38,2)) AS redelivered_total
FROM staged s LEFT JOIN lost l ON s.month IS NOT DISTINCT FROM l.month LEFT JOIN fact f ON s.month IS NOT DISTINCT FROM f.month
LEFT JOIN again a ON s.month IS NOT DISTINCT FROM a.month
"""
