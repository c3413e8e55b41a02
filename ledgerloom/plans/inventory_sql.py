"""Reference SQL (DuckDB dialect) stating what the inventory queries return. The guarded
ledger is written as a recursive walk over each product's moves in seq order."""

_LEDGER = """
WITH RECURSIVE m AS (
  SELECT s.seq, s.product_id, s.movement_type, s.quantity, s.moved_at, p.quantity AS opening,
    p.product_id IS NOT NULL AS known, coalesce(s.movement_type IN ('IN', 'OUT'), false) AS valid,
    CASE WHEN s.movement_type = 'IN' THEN s.quantity ELSE -s.quantity END AS delta
  FROM stock_moves s LEFT JOIN stock_products p ON s.product_id = p.product_id),
k AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS rn FROM m WHERE known),
step AS (
  SELECT k.*, opening AS b FROM k WHERE rn = 1
),
led(product_id, rn, seq, status, error_code, balance_before, balance_after) AS (
  SELECT product_id, rn, seq,
    CASE WHEN NOT valid THEN 'refused' WHEN opening IS NULL OR delta IS NULL THEN 'accepted'
         WHEN opening + delta < 0 THEN 'refused' ELSE 'accepted' END,
    CASE WHEN NOT valid THEN '-20001' WHEN opening IS NULL OR delta IS NULL THEN NULL
         WHEN opening + delta < 0 THEN '-20002' END,
    opening,
    CASE WHEN NOT valid THEN opening WHEN opening IS NULL OR delta IS NULL THEN NULL
         WHEN opening + delta < 0 THEN opening ELSE opening + delta END
  FROM k WHERE rn = 1
  UNION ALL
  SELECT k.product_id, k.rn, k.seq,
    CASE WHEN NOT k.valid THEN 'refused' WHEN l.balance_after IS NULL OR k.delta IS NULL THEN 'accepted'
         WHEN l.balance_after + k.delta < 0 THEN 'refused' ELSE 'accepted' END,
    CASE WHEN NOT k.valid THEN '-20001' WHEN l.balance_after IS NULL OR k.delta IS NULL THEN NULL
         WHEN l.balance_after + k.delta < 0 THEN '-20002' END,
    l.balance_after,
    CASE WHEN NOT k.valid THEN l.balance_after WHEN l.balance_after IS NULL OR k.delta IS NULL THEN NULL
         WHEN l.balance_after + k.delta < 0 THEN l.balance_after ELSE l.balance_after + k.delta END
  FROM led l JOIN k ON k.product_id = l.product_id AND k.rn = l.rn + 1
),
outcomes AS (
  SELECT seq, product_id, status, error_code, balance_before, balance_after FROM led
  UNION ALL
  SELECT seq, product_id, 'refused', 'NO_DATA_FOUND', NULL, NULL FROM m WHERE NOT known
),
full_led AS (SELECT o.*, s.movement_type, s.quantity, s.moved_at FROM outcomes o JOIN stock_moves s USING (seq))
"""

MOVE_OUTCOMES_SQL = _LEDGER + "SELECT seq, product_id, status, error_code, CAST(balance_before AS BIGINT) AS balance_before, CAST(balance_after AS BIGINT) AS balance_after FROM outcomes"

MOVEMENT_LOG_SQL = _LEDGER + """
SELECT row_number() OVER (ORDER BY seq) AS movement_id, seq, product_id, moved_at AS movement_date,
  movement_type, quantity AS quantity_changed
FROM full_led WHERE status = 'accepted'
"""

CLOSING_STOCK_SQL = _LEDGER + """, per AS (
  SELECT product_id, arg_max({'q': balance_after}, CASE WHEN status = 'accepted' THEN seq END) AS last,
    count(*) FILTER (WHERE status = 'accepted') AS acc, count(*) FILTER (WHERE error_code = '-20002') AS od
  FROM outcomes WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, p.quantity AS opening_quantity,
  CAST(CASE WHEN per.last IS NOT NULL THEN per.last.q ELSE p.quantity END AS BIGINT) AS closing_quantity,
  coalesce(per.acc, 0) AS accepted_moves, coalesce(per.od, 0) AS overdrafts_refused,
  CASE WHEN (CASE WHEN per.last IS NOT NULL THEN per.last.q ELSE p.quantity END) <= 20 THEN 'Low Stock' ELSE 'In Stock' END AS stock_status
FROM stock_products p LEFT JOIN per USING (product_id)
"""

STOCK_AUDIT_SQL = _LEDGER + """
SELECT row_number() OVER (ORDER BY seq) AS audit_id, seq, product_id, CAST(balance_before AS BIGINT) AS old_quantity,
  CAST(balance_after AS BIGINT) AS new_quantity, moved_at AS change_date, 'tester' AS changed_by
FROM full_led WHERE status = 'accepted'
"""

STATUS_HISTORY_SQL = _LEDGER + """
SELECT seq, product_id, CAST(balance_after AS BIGINT) AS quantity,
  CASE WHEN balance_after <= 20 THEN 'Low Stock' ELSE 'In Stock' END AS stock_status,
  moved_at AS from_at, lead(moved_at) OVER (PARTITION BY product_id ORDER BY seq) AS until_at
FROM full_led WHERE status = 'accepted'
"""

LOW_STOCK_ALERTS_SQL = _LEDGER + """
SELECT seq, product_id, CAST(balance_after AS BIGINT) AS new_quantity,
  '⚠ Low stock warning for Product ID ' || product_id || '. Current quantity is ' || balance_after AS message
FROM outcomes WHERE status = 'accepted' AND balance_after < 20
"""

STOCK_MESSAGES_SQL = _LEDGER + """
SELECT seq, CAST(1 AS BIGINT) AS line_no,
  '⚠ Low stock warning for Product ID ' || product_id || '. Current quantity is ' || balance_after AS message
FROM outcomes WHERE status = 'accepted' AND balance_after < 20
UNION ALL
SELECT seq, CASE WHEN balance_after < 20 THEN 2 ELSE 1 END,
  '✔ Stock movement recorded for Product ID ' || product_id || ' | New Quantity: ' || coalesce(CAST(balance_after AS VARCHAR), '')
FROM outcomes WHERE status = 'accepted'
"""

MOVEMENT_VALIDATION_SQL = """
SELECT s.seq, s.product_id, s.movement_type,
  CASE WHEN p.product_id IS NULL THEN 'NO_DATA_FOUND' ELSE '-20001' END AS error_code,
  CASE WHEN p.product_id IS NULL THEN NULL ELSE 'Invalid movement type. Use IN or OUT.' END AS reason
FROM stock_moves s LEFT JOIN stock_products p ON s.product_id = p.product_id
WHERE p.product_id IS NULL OR NOT coalesce(s.movement_type IN ('IN', 'OUT'), false)
"""

RUNNING_BALANCE_SQL = """
WITH m AS (
  SELECT s.seq, s.product_id, p.quantity AS opening,
    CASE WHEN s.movement_type = 'IN' THEN s.quantity ELSE -s.quantity END AS delta
  FROM stock_moves s JOIN stock_products p ON s.product_id = p.product_id
  WHERE s.movement_type IN ('IN', 'OUT')),
r AS (
  SELECT *, sum(delta) OVER w AS s, count(*) FILTER (WHERE delta IS NULL) OVER w AS n
  FROM m WINDOW w AS (PARTITION BY product_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, product_id, CAST(CASE WHEN opening IS NULL OR n > 0 THEN NULL ELSE opening + s END AS BIGINT) AS balance_after,
  CASE WHEN opening IS NULL OR n > 0 THEN NULL ELSE opening + s < 0 END AS overdrawn
FROM r
"""

STOCK_STATUS_SQL = """
SELECT product_id, quantity, CASE WHEN quantity <= 20 THEN 'Low Stock' ELSE 'In Stock' END AS stock_status
FROM stock_products
"""

STOCK_COVER_SQL = f"""
WITH i AS (SELECT o.product_id, sum(balance_before - balance_after) AS issued FROM ({MOVE_OUTCOMES_SQL}) o JOIN stock_moves m USING (seq)
  WHERE status = 'accepted' AND balance_after < balance_before
    AND moved_at >= TIMESTAMP '2025-01-01' - INTERVAL 90 DAY AND moved_at < TIMESTAMP '2025-01-01' GROUP BY ALL)
SELECT product_id, closing_quantity, CAST(coalesce(issued, 0) AS BIGINT) AS issued, CAST(closing_quantity AS DOUBLE) * 90 / issued AS days_of_cover
FROM ({CLOSING_STOCK_SQL}) LEFT JOIN i USING (product_id)
"""
