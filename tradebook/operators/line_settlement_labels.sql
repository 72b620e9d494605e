-- line_settlement_labels: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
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
, staged AS (
  SELECT line_id,
    CASE WHEN is_booked = true AND is_nominated = true AND coalesce(is_delivered, false) = false THEN 'open'
         WHEN is_booked = true AND is_nominated = true AND (is_delivered = true OR is_cancelled = true) THEN 'realised'
    END AS stage
  FROM fuel_lines WHERE is_deleted = false AND is_lost = false
), sided AS (
  SELECT line_id, stage, 'seller' AS side FROM staged WHERE stage IS NOT NULL
  UNION ALL
  SELECT line_id, stage, 'customer' AS side FROM staged WHERE stage IS NOT NULL
)
SELECT s.line_id, s.side, d.id,
  CASE WHEN s.stage = 'open' THEN CASE WHEN s.side = 'seller' THEN 'Not paid' ELSE 'Not received' END
       WHEN d.id IS NULL THEN NULL
       WHEN s.side = 'seller' THEN CASE coalesce(d.settlement_type, 0) WHEN 0 THEN 'Not paid' WHEN 1 THEN 'Partly paid' WHEN 2 THEN 'Paid' END
       ELSE CASE coalesce(d.settlement_type, 0) WHEN 0 THEN 'Not received' WHEN 1 THEN 'Partly received' WHEN 2 THEN 'Received' END
  END AS label
FROM sided s LEFT JOIN docs d ON d.line_id = s.line_id AND d.side = s.side AND d.type = 0
