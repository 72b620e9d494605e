-- job_settlement_status: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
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
SELECT job_id, side, sum(subtotal) AS billed, sum(paid) AS paid,
  CASE WHEN (sign(sum(paid)) * floor(abs(sum(paid)) * 100 + 0.5 + 1e-6) / 100 + 0.0) >= (sign(sum(subtotal)) * floor(abs(sum(subtotal)) * 100 + 0.5 + 1e-6) / 100 + 0.0) THEN CASE WHEN side = 'seller' THEN 'Paid' ELSE 'Received' END
       WHEN sum(paid) > 0 THEN CASE WHEN side = 'seller' THEN 'Partly Paid' ELSE 'Partly Received' END
       ELSE CASE WHEN side = 'seller' THEN 'Not Paid' ELSE 'Not Received' END END AS status
FROM docs WHERE type = 0 GROUP BY job_id, side
