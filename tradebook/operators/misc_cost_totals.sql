-- misc_cost_totals: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
SELECT job_id, 'customer' AS side, count(*) AS cost_rows, sum(amount) AS amount, sum(amount_usd) AS amount_usd
FROM misc_costs WHERE is_deleted = false AND is_from_customer = true GROUP BY job_id
UNION ALL
SELECT job_id, 'seller' AS side, count(*) AS cost_rows, sum(amount) AS amount, sum(amount_usd) AS amount_usd
FROM misc_costs WHERE is_deleted = false AND is_to_seller = true GROUP BY job_id
