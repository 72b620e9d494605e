-- document_version_audit: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH raw AS (
  SELECT 'seller' AS side, id, modified_at FROM seller_invoices
  UNION ALL
  SELECT 'customer' AS side, id, modified_at FROM customer_invoices
)
SELECT side, id, count(*) AS rows, count(DISTINCT modified_at) AS versions,
       count(*) - count(DISTINCT modified_at) AS copies,
       min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at
FROM raw GROUP BY side, id HAVING count(*) > 1
