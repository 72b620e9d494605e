-- cash_dates: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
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
SELECT side, id,
       coalesce(CAST(expected_at AS DATE), CAST(due_at AS DATE)) AS filter_date,
       coalesce(CAST(settled_at AS DATE), CAST(acknowledged_at AS DATE)) AS settled_date
FROM docs
