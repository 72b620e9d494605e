-- trading_result_cube: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH docs AS (
  SELECT d.job_id, coalesce(CASE WHEN r.code = 'AED' THEN (CASE WHEN d.type = 1 THEN -abs(d.total) ELSE d.total END) / 3.6725 ELSE (CASE WHEN d.type = 1 THEN -abs(d.total) ELSE d.total END) * d.rate END, 0) AS sales, 0 AS purchases
  FROM (SELECT * FROM customer_invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1) d LEFT JOIN registry r ON r.entity_id = d.currency_id WHERE d.is_deleted = false
  UNION ALL
  SELECT d.job_id, 0, coalesce(CASE WHEN r.code = 'AED' THEN (CASE WHEN d.type = 1 THEN -abs(d.total) ELSE d.total END) / 3.6725 ELSE (CASE WHEN d.type = 1 THEN -abs(d.total) ELSE d.total END) * d.rate END, 0)
  FROM (SELECT * FROM seller_invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1) d LEFT JOIN registry r ON r.entity_id = d.currency_id WHERE d.is_deleted = false
), billed AS (
  SELECT job_id, sum(sales) AS sales, sum(purchases) AS purchases FROM docs GROUP BY job_id
), rows AS (
  SELECT CAST(date_trunc('month', j.delivery_start_at) AS DATE) AS month, j.trader_id, j.port_id, j.customer_id, b.sales, b.purchases
  FROM jobs j JOIN billed b ON b.job_id = j.job_id WHERE j.is_deleted = false
)
SELECT CASE grouping(month, trader_id, port_id) WHEN 0 THEN 'month+trader_id+port_id' WHEN 1 THEN 'month+trader_id'
    WHEN 2 THEN 'month+port_id' WHEN 3 THEN 'month' WHEN 4 THEN 'trader_id+port_id' WHEN 5 THEN 'trader_id'
    WHEN 6 THEN 'port_id' ELSE 'all' END AS level,
  month, trader_id, port_id, count(*) AS jobs, count(DISTINCT customer_id) AS customers,
  sum(sales) AS sales_usd, sum(purchases) AS purchases_usd, sum(sales) - sum(purchases) AS result_usd
FROM rows GROUP BY CUBE (month, trader_id, port_id)
