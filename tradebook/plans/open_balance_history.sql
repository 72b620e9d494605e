-- Open and overdue balances at every month end, rebuilt by looking up each month's state anew.
WITH versions AS (
    SELECT 'seller' AS side, id, modified_at, is_deleted, balance, rate, currency_id, due_at FROM seller_invoices
    UNION
    SELECT 'customer', id, modified_at, is_deleted, balance, rate, currency_id, due_at FROM customer_invoices
), months AS (
    SELECT side, last_day(CAST(unnest(generate_series(date_trunc('month', min(modified_at)), date_trunc('month', max(modified_at)), INTERVAL 1 MONTH)) AS DATE)) AS month_end
    FROM versions GROUP BY side
), states AS (
    SELECT m.month_end, v.* FROM months m JOIN versions v ON v.side = m.side AND CAST(v.modified_at AS DATE) <= m.month_end
    QUALIFY v.modified_at = max(v.modified_at) OVER (PARTITION BY m.side, m.month_end, v.id)
), valued AS (
    SELECT s.side, s.month_end, CAST(due_at AS DATE) < month_end AS late,
        coalesce(CASE WHEN r.code = 'AED' THEN balance / 3.6725 ELSE balance * rate END, 0) AS usd
    FROM states s LEFT JOIN registry r ON r.entity_id = s.currency_id
    WHERE s.is_deleted = false AND balance <> 0
)
SELECT m.side, m.month_end, count(v.usd) AS documents, coalesce(sum(v.usd), 0) AS balance_usd,
    coalesce(sum(v.usd) FILTER (v.late), 0) AS overdue_usd
FROM months m LEFT JOIN valued v ON v.side = m.side AND v.month_end = m.month_end
GROUP BY m.side, m.month_end
