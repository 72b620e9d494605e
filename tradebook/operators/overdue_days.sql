-- overdue_days: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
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
, dated AS (
  SELECT d.side, d.id, d.status, j.status AS job_status,
         coalesce(CAST(d.due_at AS DATE), CAST(j.delivery_start_at AS DATE) + d.credit_days) AS due_date
  FROM docs d LEFT JOIN jobs j ON j.job_id = d.job_id
)
SELECT side, id, due_date,
       CAST(CASE WHEN job_status IN (700, 800) THEN NULL
            WHEN (side = 'seller' AND status = 50) OR (side = 'customer' AND status = 60) THEN 0
            ELSE date_diff('day', due_date, DATE '2025-12-31') END AS INTEGER) AS overdue_days
FROM dated
