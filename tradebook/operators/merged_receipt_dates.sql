-- merged_receipt_dates: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH customer AS (
  SELECT * FROM customer_invoices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1
), firsts AS (
  SELECT merge_code, coalesce(CAST(settled_at AS DATE), CAST(acknowledged_at AS DATE)) AS receipt_date
  FROM customer WHERE merge_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY merge_code ORDER BY id) = 1
)
SELECT c.id, c.merge_code, f.receipt_date
FROM customer c JOIN firsts f ON f.merge_code = c.merge_code
