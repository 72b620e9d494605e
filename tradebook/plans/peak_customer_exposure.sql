-- peak_customer_exposure: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH docs AS (
  SELECT j.customer_id, d.created_at, coalesce(d.settled_at > d.created_at, false) AS settles, d.settled_at,
    coalesce(CASE WHEN r.code = 'AED' THEN (CASE WHEN d.type = 1 THEN -abs(d.total) ELSE d.total END) / 3.6725 ELSE (CASE WHEN d.type = 1 THEN -abs(d.total) ELSE d.total END) * d.rate END, 0) AS whole,
    coalesce(CASE WHEN r.code = 'AED' THEN (CASE WHEN d.type = 1 THEN -abs(d.balance) ELSE d.balance END) / 3.6725 ELSE (CASE WHEN d.type = 1 THEN -abs(d.balance) ELSE d.balance END) * d.rate END, 0) AS rest
  FROM (SELECT * FROM customer_invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1) d
  JOIN jobs j ON j.job_id = d.job_id
  LEFT JOIN registry r ON r.entity_id = d.currency_id
  WHERE d.is_deleted = false AND j.customer_id IS NOT NULL
), changes AS (
  SELECT customer_id, created_at AS instant, CASE WHEN settles THEN whole ELSE rest END AS amount FROM docs
  UNION ALL SELECT customer_id, settled_at, rest - whole FROM docs WHERE settles
), owed AS (
  SELECT customer_id, instant, sum(sum(amount)) OVER (PARTITION BY customer_id ORDER BY instant) AS owed FROM changes GROUP BY customer_id, instant
), peaks AS (
  SELECT customer_id, greatest(max(owed), 0) AS peak FROM owed GROUP BY customer_id
)
SELECT p.customer_id, (SELECT count(*) FROM docs d WHERE d.customer_id = p.customer_id) AS documents, p.peak AS peak_usd,
  (SELECT min(instant) FROM owed o WHERE o.customer_id = p.customer_id AND p.peak > 0 AND o.owed >= p.peak - 0.01) AS peak_at
FROM peaks p
