-- best_known_line_values: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH seller AS (
  SELECT * FROM seller_invoices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1
), customer AS (
  SELECT * FROM customer_invoices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1
), docs AS (
  SELECT 'seller' AS side, id, job_id, line_id, line_seller_id, currency_id, number, merge_code,
         type, status, settlement_type, credit_days, rate, qty, price, additional_usd, discount,
         vat, misc_cost, subtotal, total, balance, paid, due_at, expected_at, approved_at,
         settled_at, acknowledged_at
  FROM seller WHERE is_deleted = false
  UNION ALL
  SELECT 'customer' AS side, id, job_id, line_id, line_seller_id, currency_id, number, merge_code,
         type, status, settlement_type, credit_days, rate, qty, price, additional_usd, discount,
         vat, misc_cost, subtotal, total, balance, paid, due_at, expected_at, approved_at,
         settled_at, acknowledged_at
  FROM customer WHERE is_deleted = false
)
, billed AS (SELECT line_id, sum(qty) AS q FROM docs WHERE side = 'seller' AND type = 0 GROUP BY line_id)
, delivered AS (SELECT line_id, sum(qty) AS q FROM deliveries WHERE is_deleted = false GROUP BY line_id)
, nom AS (
  SELECT ls.line_id, n.* FROM nominations n
  JOIN line_sellers ls ON ls.line_seller_id = n.line_seller_id AND ls.is_deleted = false
  WHERE n.is_deleted = false
  QUALIFY row_number() OVER (PARTITION BY ls.line_id ORDER BY n.nomination_id DESC) = 1
)
SELECT l.line_id,
       coalesce(b.q, d.q, n.qty_max) AS qty,
       coalesce(n.qty_min, l.qty_min) AS qty_min,
       coalesce(n.qty_max, l.qty_max) AS qty_max,
       coalesce(n.stem_at, n.booked_at) AS stem_at,
       coalesce(l.grade_spec_id, n.grade_spec_id) AS grade_spec_id
FROM fuel_lines l
LEFT JOIN billed b ON b.line_id = l.line_id
LEFT JOIN delivered d ON d.line_id = l.line_id
LEFT JOIN nom n ON n.line_id = l.line_id
WHERE l.is_deleted = false
