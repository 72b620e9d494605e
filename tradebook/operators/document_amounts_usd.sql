-- document_amounts_usd: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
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
SELECT d.side, d.id, c.code AS currency_code,
       (sign(CASE WHEN c.code = 'AED' THEN d.subtotal / 3.6725 ELSE d.subtotal * d.rate END) * floor(abs(CASE WHEN c.code = 'AED' THEN d.subtotal / 3.6725 ELSE d.subtotal * d.rate END) * 100 + 0.5 + 1e-6) / 100 + 0.0) AS subtotal_usd,
       (sign(CASE WHEN c.code = 'AED' THEN d.total / 3.6725 ELSE d.total * d.rate END) * floor(abs(CASE WHEN c.code = 'AED' THEN d.total / 3.6725 ELSE d.total * d.rate END) * 100 + 0.5 + 1e-6) / 100 + 0.0) AS total_usd,
       (sign(CASE WHEN c.code = 'AED' THEN d.paid / 3.6725 ELSE d.paid * d.rate END) * floor(abs(CASE WHEN c.code = 'AED' THEN d.paid / 3.6725 ELSE d.paid * d.rate END) * 100 + 0.5 + 1e-6) / 100 + 0.0) AS paid_usd,
       (sign(CASE WHEN c.code = 'AED' THEN d.balance / 3.6725 ELSE d.balance * d.rate END) * floor(abs(CASE WHEN c.code = 'AED' THEN d.balance / 3.6725 ELSE d.balance * d.rate END) * 100 + 0.5 + 1e-6) / 100 + 0.0) AS balance_usd
FROM docs d LEFT JOIN registry c ON c.entity_id = d.currency_id
