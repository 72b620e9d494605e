-- header_charge_allocation: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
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
, g AS (
  SELECT d.*, l.description,
         d.qty / NULLIF(sum(d.qty) OVER grp, 0) AS weight,
         d.additional_usd / d.rate AS add_lc
  FROM docs d LEFT JOIN fuel_lines l ON l.line_id = d.line_id
  WHERE d.type = 0 AND d.merge_code IS NOT NULL
  WINDOW grp AS (PARTITION BY d.side, d.job_id, d.merge_code)
), a AS (
  SELECT *,
    CASE WHEN add_lc IS NOT NULL AND add_lc <> 0 THEN add_lc ELSE max(add_lc) OVER run END * weight AS a_add,
    CASE WHEN vat IS NOT NULL AND vat <> 0 THEN vat ELSE max(vat) OVER run END * weight AS a_vat,
    CASE WHEN discount IS NOT NULL AND discount <> 0 THEN discount ELSE max(discount) OVER run END * weight AS a_disc,
    CASE WHEN paid IS NOT NULL AND paid <> 0 THEN paid ELSE max(paid) OVER run END AS p
  FROM g
  WINDOW run AS (PARTITION BY side, job_id, merge_code
                 ORDER BY description COLLATE "C" ASC NULLS FIRST, id ASC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT side, id, job_id, merge_code, weight, a_add AS additional, a_vat AS vat, a_disc AS discount FROM a
