"""Reference SQL (DuckDB dialect) stating what the sales queries return, over the landed
tables registered as views under their own names. Tests compare the Spark jobs with it."""

# A line is well-formed when it is exactly one JSON object.
_WELL_FORMED = "coalesce(CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'OBJECT' END, false)"

_TS = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"

STAGED_CUSTOMERS_SQL = f"""
SELECT file_name, line_no,
  TRY_CAST(json_extract_string(raw_data, '$.customer_id') AS BIGINT) AS customer_id,
  json_extract_string(raw_data, '$.name') AS name,
  json_extract_string(raw_data, '$.email') AS email,
  json_extract_string(raw_data, '$.country') AS country,
  CASE WHEN regexp_full_match(json_extract_string(raw_data, '$.created_at'), '{_TS}')
       THEN TRY_CAST(json_extract_string(raw_data, '$.created_at') AS TIMESTAMP) END AS created_at,
  TIMESTAMP '2024-03-05 10:00:00' AS loaded_at
FROM (SELECT file_name, line_no, CASE WHEN {_WELL_FORMED} THEN raw_data END AS raw_data FROM customer_feed) WHERE raw_data IS NOT NULL
"""

STAGED_TRANSACTIONS_SQL = f"""
WITH typed AS (
  SELECT file_name, line_no,
    TRY_CAST(json_extract_string(raw_data, '$.transaction_id') AS BIGINT) AS transaction_id,
    TRY_CAST(json_extract_string(raw_data, '$.customer_id') AS BIGINT) AS customer_id,
    TRY_CAST(json_extract_string(raw_data, '$.product_id') AS BIGINT) AS product_id,
    TRY_CAST(round(TRY_CAST(json_extract_string(raw_data, '$.quantity') AS DECIMAL(38,18)), 0) AS BIGINT) AS quantity,
    TRY_CAST(round(TRY_CAST(json_extract_string(raw_data, '$.unit_price') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS unit_price,
    CASE WHEN regexp_full_match(json_extract_string(raw_data, '$.transaction_date'), '{_DATE}')
         THEN TRY_CAST(json_extract_string(raw_data, '$.transaction_date') AS DATE) END AS transaction_date
  FROM (SELECT file_name, line_no, CASE WHEN {_WELL_FORMED} THEN raw_data END AS raw_data FROM txn_feed) WHERE raw_data IS NOT NULL
)
SELECT file_name, line_no, transaction_id, customer_id, product_id, quantity, unit_price,
  CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(20,2)) AS transaction_total,
  transaction_date, TIMESTAMP '2024-03-05 10:00:00' AS loaded_at
FROM typed
"""

STAGED_PRODUCTS_SQL = f"""
SELECT file_name, line_no,
  TRY_CAST(json_extract_string(raw_data, '$.product_id') AS BIGINT) AS product_id,
  json_extract_string(raw_data, '$.product_name') AS product_name,
  json_extract_string(raw_data, '$.category') AS category,
  TRY_CAST(round(TRY_CAST(json_extract_string(raw_data, '$.unit_price') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS unit_price,
  TRY_CAST(json_extract_string(raw_data, '$.supplier_id') AS BIGINT) AS supplier_id,
  TIMESTAMP '2024-03-05 10:00:00' AS loaded_at
FROM (SELECT file_name, line_no, CASE WHEN {_WELL_FORMED} THEN raw_data END AS raw_data FROM product_feed) WHERE raw_data IS NOT NULL
"""

_STAGED = f"""
WITH c AS ({STAGED_CUSTOMERS_SQL}), t AS ({STAGED_TRANSACTIONS_SQL}), p AS ({STAGED_PRODUCTS_SQL})
"""

MALFORMED_FEED_LINES_SQL = f"""
SELECT 'customers' AS feed, file_name, line_no, raw_data FROM customer_feed WHERE NOT {_WELL_FORMED}
UNION ALL
SELECT 'transactions', file_name, line_no, raw_data FROM txn_feed WHERE NOT {_WELL_FORMED}
UNION ALL
SELECT 'products', file_name, line_no, raw_data FROM product_feed WHERE NOT {_WELL_FORMED}
"""

STAGING_COUNTS_SQL = _STAGED + """
SELECT 'customers' AS check_name, (SELECT count(*) FROM c) AS row_count
UNION ALL SELECT 'transactions', (SELECT count(*) FROM t)
UNION ALL SELECT 'transactions_null_customer', (SELECT count(*) FROM t WHERE customer_id IS NULL)
UNION ALL SELECT 'products', (SELECT count(*) FROM p)
"""

_FACT = """
SELECT t.transaction_date AS sales_date, t.customer_id, t.product_id, p.category, c.country,
  CAST(sum(t.quantity) AS BIGINT) AS quantity_sold,
  CAST(sum(t.transaction_total) AS DECIMAL(38,2)) AS total_sales,
  count(DISTINCT t.transaction_id) AS transaction_count
FROM t JOIN c ON t.customer_id = c.customer_id JOIN p ON t.product_id = p.product_id
GROUP BY ALL
"""

SALES_FACT_SQL = _STAGED + _FACT

_DIM = """
SELECT c.customer_id, c.name, c.email, c.country, c.created_at,
  count(DISTINCT t.transaction_id) AS lifetime_transactions,
  CAST(sum(t.transaction_total) AS DECIMAL(38,2)) AS lifetime_value,
  max(t.transaction_date) AS last_purchase_date
FROM c LEFT JOIN t ON c.customer_id = t.customer_id
GROUP BY ALL
"""

CUSTOMER_SUMMARY_SQL = _STAGED + _DIM


def _half_away_ratio(num: str, den: str) -> str:
    """num / den rounded half away from zero to 2 decimals, in exact integer cents."""
    cents = f"CAST({num} * 100 AS HUGEINT)"
    return (
        f"CASE WHEN {den} <> 0 THEN CAST(sign({cents}) * ((2 * abs({cents}) + {den}) // (2 * {den})) "
        f"AS DECIMAL(38,0)) / 100 END"
    )


DAILY_SALES_SQL = _STAGED + f""", fact AS ({_FACT}), d AS (
  SELECT sales_date, CAST(sum(total_sales) AS DECIMAL(38,2)) AS daily_total,
    count(DISTINCT customer_id) AS unique_customers, CAST(sum(quantity_sold) AS BIGINT) AS units_sold
  FROM fact GROUP BY sales_date)
SELECT sales_date, daily_total, unique_customers, units_sold,
  CAST({_half_away_ratio('daily_total', 'unique_customers')} AS DECIMAL(38,2)) AS avg_order_value
FROM d ORDER BY sales_date DESC NULLS FIRST
"""

TOP_PRODUCTS_SQL = _STAGED + f""", fact AS ({_FACT})
SELECT product_id, category, CAST(sum(quantity_sold) AS BIGINT) AS total_quantity,
  CAST(sum(total_sales) AS DECIMAL(38,2)) AS total_sales
FROM fact GROUP BY product_id, category ORDER BY total_sales DESC NULLS FIRST
"""

_SEGMENT = """CASE WHEN lifetime_value >= 10000 THEN 'VIP' WHEN lifetime_value >= 5000 THEN 'Gold'
  WHEN lifetime_value >= 1000 THEN 'Silver' ELSE 'Bronze' END"""

CUSTOMER_SEGMENTS_SQL = _STAGED + f""", dim AS ({_DIM}), b AS (
  SELECT {_SEGMENT} AS segment, lifetime_value, last_purchase_date FROM dim WHERE lifetime_transactions > 0),
s AS (SELECT segment, count(*) AS customer_count, sum(lifetime_value) AS total,
  count(lifetime_value) AS valued, max(last_purchase_date) AS most_recent_purchase FROM b GROUP BY segment)
SELECT segment, customer_count, CAST(total AS DECIMAL(38,2)) AS segment_total_value,
  CAST({_half_away_ratio('total', 'valued')} AS DECIMAL(38,2)) AS avg_customer_value, most_recent_purchase
FROM s ORDER BY segment_total_value DESC
"""

CUSTOMER_SEGMENT_OF_SQL = _STAGED + f""", dim AS ({_DIM})
SELECT customer_id, name, email, country, created_at, lifetime_value, {_SEGMENT} AS segment
FROM dim WHERE lifetime_transactions > 0
"""

UNMATCHED_LINES_SQL = _STAGED + """
SELECT file_name, line_no, transaction_id, customer_id, product_id,
  CASE WHEN customer_id IS NULL THEN 'null_customer'
       WHEN customer_id NOT IN (SELECT customer_id FROM c WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
       WHEN product_id IS NULL THEN 'null_product'
       WHEN product_id NOT IN (SELECT product_id FROM p WHERE product_id IS NOT NULL) THEN 'unknown_product' END AS reason
FROM t WHERE reason IS NOT NULL
"""

REPEATED_CUSTOMER_KEYS_SQL = f"""
WITH c AS ({STAGED_CUSTOMERS_SQL}), r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_name, line_no) AS rn
  FROM c WHERE customer_id IS NOT NULL)
SELECT r.file_name, r.line_no, r.customer_id, w.file_name AS first_file_name, w.line_no AS first_line_no,
  (r.name IS NOT DISTINCT FROM w.name AND r.email IS NOT DISTINCT FROM w.email
   AND r.country IS NOT DISTINCT FROM w.country AND r.created_at IS NOT DISTINCT FROM w.created_at) AS identical
FROM r JOIN r AS w ON r.customer_id = w.customer_id AND w.rn = 1
WHERE r.rn > 1
"""

REFRESH_AUDIT_SQL = _STAGED + f""", fact AS ({_FACT}), dim AS ({_DIM})
SELECT TIMESTAMP '2024-03-05 10:00:00' AS load_timestamp, 'staging' AS stage_name, 'customers' AS table_name,
  (SELECT count(*) FROM c) AS row_count, true AS success_indicator
UNION ALL SELECT TIMESTAMP '2024-03-05 10:00:00', 'staging', 'transactions', (SELECT count(*) FROM t), true
UNION ALL SELECT TIMESTAMP '2024-03-05 10:00:00', 'staging', 'products', (SELECT count(*) FROM p), true
UNION ALL SELECT TIMESTAMP '2024-03-05 10:00:00', 'production', 'fact_sales', (SELECT count(*) FROM fact), true
UNION ALL SELECT TIMESTAMP '2024-03-05 10:00:00', 'production', 'dim_customers', (SELECT count(*) FROM dim), true
"""
