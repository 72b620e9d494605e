-- counter_side_figures: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH seller AS (
  SELECT * FROM seller_invoices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1
), customer AS (
  SELECT * FROM customer_invoices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1
), docs AS (
  SELECT 'seller' AS side, id, line_id, type, total, subtotal, additional_usd, misc_cost
  FROM seller WHERE is_deleted = false
  UNION ALL
  SELECT 'customer' AS side, id, line_id, type, total, subtotal, additional_usd, misc_cost
  FROM customer WHERE is_deleted = false
), costs AS (
  SELECT 'customer' AS side, job_id, line_seller_id, sum(amount_usd) AS amount FROM misc_costs
  WHERE is_deleted = false AND is_from_customer = true GROUP BY job_id, line_seller_id
  UNION ALL
  SELECT 'seller' AS side, job_id, line_seller_id, sum(amount_usd) AS amount FROM misc_costs
  WHERE is_deleted = false AND is_to_seller = true GROUP BY job_id, line_seller_id
), winners AS (
  SELECT l.line_id, ls.line_seller_id, ls.job_id AS ls_job
  FROM fuel_lines l
  JOIN line_sellers ls ON ls.line_id = l.line_id AND ls.seller_id = l.seller_id AND ls.is_deleted = false
  WHERE l.is_deleted = false AND l.is_lost = false
), base AS (
  SELECT *, 'seller' AS side, 'customer' AS other FROM winners
  UNION ALL
  SELECT *, 'customer' AS side, 'seller' AS other FROM winners
)
SELECT b.side, b.line_id, d.id,
       CASE d.type WHEN 0 THEN 'Invoice' WHEN 1 THEN 'Credit Note' WHEN 2 THEN 'Debit Note' END AS invoice_type,
       CASE WHEN d.type = 0 THEN o.id END AS counter_id,
       CASE WHEN d.type = 0 THEN o.total END AS counter_total,
       CASE WHEN d.type = 0 THEN o.subtotal END AS counter_subtotal,
       CASE WHEN d.type = 0 THEN o.additional_usd END AS counter_additional_cost,
       CASE WHEN d.type IS NULL THEN c.amount WHEN d.type = 0 THEN o.misc_cost END AS counter_misc_cost
FROM base b
LEFT JOIN docs d ON d.side = b.side AND d.line_id = b.line_id
LEFT JOIN docs o ON o.side = b.other AND o.line_id = b.line_id AND o.type = 0
LEFT JOIN costs c ON c.side = b.other AND c.line_seller_id = b.line_seller_id AND c.job_id = b.ls_job
