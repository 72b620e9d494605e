-- aging_history: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH dates AS (
  SELECT CAST(last_day(d) AS DATE) AS as_of FROM range(DATE '2023-03-01', DATE '2026-01-01', INTERVAL 3 MONTH) t(d)
), versions AS (
  SELECT 'seller' AS side, seller_id AS party_id, id, modified_at, is_deleted, type, currency_id, rate, balance, due_at FROM seller_invoices
  UNION ALL
  SELECT 'customer', j.customer_id, c.id, c.modified_at, c.is_deleted, c.type, c.currency_id, c.rate, c.balance, c.due_at
  FROM customer_invoices c LEFT JOIN jobs j ON j.job_id = c.job_id
), states AS (
  SELECT as_of, v.* FROM dates JOIN versions v ON v.modified_at < as_of + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY as_of, side, id ORDER BY modified_at DESC) = 1
), open AS (
  SELECT as_of, side, party_id, date_diff('day', CAST(due_at AS DATE), as_of) AS late,
    coalesce(CASE WHEN s.type = 1 THEN -abs(balance) ELSE balance END * CASE WHEN r.code = 'AED' THEN 1 / 3.6725 ELSE rate END, 0) AS usd
  FROM states s LEFT JOIN registry r ON r.entity_id = s.currency_id
  WHERE s.is_deleted = false AND balance <> 0
)
SELECT as_of, side, party_id, count(*) AS documents,
  sum(CASE WHEN late <= 0 THEN usd ELSE 0 END) AS not_due_usd,
  sum(CASE WHEN late BETWEEN 1 AND 30 THEN usd ELSE 0 END) AS overdue_1_30_usd,
  sum(CASE WHEN late BETWEEN 31 AND 60 THEN usd ELSE 0 END) AS overdue_31_60_usd,
  sum(CASE WHEN late BETWEEN 61 AND 90 THEN usd ELSE 0 END) AS overdue_61_90_usd,
  sum(CASE WHEN late > 90 THEN usd ELSE 0 END) AS overdue_over_90_usd,
  sum(CASE WHEN late IS NULL THEN usd ELSE 0 END) AS unaged_usd,
  sum(usd) AS total_usd
FROM open GROUP BY as_of, side, party_id
