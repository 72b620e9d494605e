-- payee_names: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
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
, cp AS (
  SELECT entity_id, kind, name FROM registry
  WHERE kind IN ('surveyor', 'agent', 'supplier', 'broker', 'seller')
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY
     CASE kind WHEN 'surveyor' THEN 1 WHEN 'agent' THEN 2 WHEN 'supplier' THEN 3
               WHEN 'broker' THEN 4 ELSE 5 END) = 1
), sel AS (SELECT entity_id, name FROM registry WHERE kind = 'seller')
SELECT s.id,
       CASE WHEN cp.entity_id IS NOT NULL THEN cp.kind
            WHEN s1.entity_id IS NOT NULL OR s2.entity_id IS NOT NULL THEN 'seller' END AS payee_kind,
       CASE WHEN cp.entity_id IS NOT NULL THEN cp.name ELSE coalesce(s1.name, s2.name) END AS payee_name
FROM (SELECT * FROM seller WHERE is_deleted = false) s
LEFT JOIN fuel_lines l ON l.line_id = s.line_id
LEFT JOIN cp ON cp.entity_id = s.counterparty_id
LEFT JOIN sel s1 ON s1.entity_id = s.seller_id
LEFT JOIN sel s2 ON s2.entity_id = l.seller_id
