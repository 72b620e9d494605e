-- paid_to_date: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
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
, adv AS (
  SELECT side, line_id, sum(paid) AS advance FROM proformas WHERE is_deleted = false GROUP BY side, line_id
)
SELECT d.side, d.id, coalesce(a.advance, 0.0) AS advance,
       CASE WHEN d.side = 'seller' THEN coalesce(d.total - d.balance, 0.0)
            ELSE coalesce(d.total, 0.0) - coalesce(d.balance, 0.0) END + coalesce(a.advance, 0.0) AS paid_to_date
FROM docs d LEFT JOIN adv a ON a.side = d.side AND a.line_id = d.line_id
