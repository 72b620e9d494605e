-- job_result_refresh: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH versions AS (
  SELECT 'seller' AS side, id, job_id, currency_id, rate, type, total, is_deleted, modified_at FROM seller_invoices
  UNION ALL
  SELECT 'customer', id, job_id, currency_id, rate, type, total, is_deleted, modified_at FROM customer_invoices
), old_state AS (
  SELECT * FROM versions WHERE modified_at < TIMESTAMP '2025-01-01'
  QUALIFY row_number() OVER (PARTITION BY side, id ORDER BY modified_at DESC) = 1
), new_state AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY side, id ORDER BY modified_at DESC) = 1
), changed AS (
  SELECT DISTINCT side, id FROM versions WHERE modified_at >= TIMESTAMP '2025-01-01'
), listed AS (
  SELECT job_id, count(*) AS changed_documents FROM (
    SELECT side, id, job_id FROM old_state SEMI JOIN changed USING (side, id)
    UNION SELECT side, id, job_id FROM new_state SEMI JOIN changed USING (side, id)
  ) GROUP BY job_id
), old_results AS (
  SELECT job_id, sum(CASE side WHEN 'customer' THEN 1 ELSE -1 END * coalesce(CASE WHEN r.code = 'AED' THEN (CASE WHEN d.type = 1 THEN -abs(d.total) ELSE d.total END) / 3.6725 ELSE (CASE WHEN d.type = 1 THEN -abs(d.total) ELSE d.total END) * d.rate END, 0)) AS result
  FROM old_state d LEFT JOIN registry r ON r.entity_id = d.currency_id WHERE d.is_deleted = false GROUP BY job_id
), new_results AS (
  SELECT job_id, sum(CASE side WHEN 'customer' THEN 1 ELSE -1 END * coalesce(CASE WHEN r.code = 'AED' THEN (CASE WHEN d.type = 1 THEN -abs(d.total) ELSE d.total END) / 3.6725 ELSE (CASE WHEN d.type = 1 THEN -abs(d.total) ELSE d.total END) * d.rate END, 0)) AS result
  FROM new_state d LEFT JOIN registry r ON r.entity_id = d.currency_id WHERE d.is_deleted = false GROUP BY job_id
)
SELECT l.job_id, l.changed_documents, coalesce(o.result, 0) AS old_result_usd, coalesce(n.result, 0) AS new_result_usd
FROM listed l LEFT JOIN old_results o ON o.job_id = l.job_id LEFT JOIN new_results n ON n.job_id = l.job_id
