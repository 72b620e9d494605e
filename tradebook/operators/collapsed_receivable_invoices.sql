-- collapsed_receivable_invoices: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH customer AS (
  SELECT * FROM customer_invoices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1
), first_delivery AS (
  SELECT line_id, min(delivered_at) AS first_at FROM deliveries WHERE is_deleted = false GROUP BY line_id
)
SELECT coalesce(c.number, j.code) AS invoice_key,
       min(CAST(c.due_at AS DATE)) AS due_date,
       min(CAST(c.approved_at AS DATE)) AS invoice_date,
       max(CASE WHEN c.due_at IS NOT NULL THEN CAST(f.first_at AS DATE) END) AS delivery_date,
       count(*) AS rows, sum(c.total) AS total, sum(c.balance) AS balance, sum(c.paid) AS paid
FROM customer c
LEFT JOIN jobs j ON j.job_id = c.job_id
LEFT JOIN first_delivery f ON f.line_id = c.line_id
WHERE c.is_deleted = false
GROUP BY 1
