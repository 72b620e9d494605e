-- effective_delivery_dates: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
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
, first_delivery AS (
  SELECT line_id, min(delivered_at) AS first_at FROM deliveries WHERE is_deleted = false GROUP BY line_id
)
SELECT d.side, d.id,
       CASE WHEN l.is_cancelled = true AND l.cancel_type = 0 THEN CAST(d.approved_at AS DATE)
            ELSE CAST(f.first_at AS DATE) END AS delivery_date
FROM docs d
LEFT JOIN fuel_lines l ON l.line_id = d.line_id
LEFT JOIN first_delivery f ON f.line_id = d.line_id
