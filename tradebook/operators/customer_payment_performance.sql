-- customer_payment_performance: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH customer AS (
  SELECT * FROM customer_invoices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1
), firsts AS (
  SELECT merge_code, coalesce(CAST(settled_at AS DATE), CAST(acknowledged_at AS DATE)) AS receipt_date
  FROM customer WHERE merge_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY merge_code ORDER BY id) = 1
), counted AS (
  SELECT j.customer_id, c.id, c.merge_code, CAST(c.due_at AS DATE) AS due_date,
         CASE WHEN c.merge_code IS NULL THEN coalesce(CAST(c.settled_at AS DATE), CAST(c.acknowledged_at AS DATE))
              ELSE f.receipt_date END AS receipt
  FROM customer c
  JOIN jobs j ON j.job_id = c.job_id AND j.is_deleted = false
  LEFT JOIN firsts f ON f.merge_code = c.merge_code
  WHERE c.status IN (50, 60)
), once AS (
  SELECT * FROM counted
  QUALIFY merge_code IS NULL
       OR row_number() OVER (PARTITION BY customer_id, merge_code ORDER BY id) = 1
)
SELECT customer_id, (sign(avg(CAST(date_diff('day', due_date, receipt) AS DOUBLE))) * floor(abs(avg(CAST(date_diff('day', due_date, receipt) AS DOUBLE))) * 100 + 0.5 + 1e-6) / 100 + 0.0) AS days_late
FROM once WHERE due_date IS NOT NULL AND receipt IS NOT NULL
GROUP BY customer_id
