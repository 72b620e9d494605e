-- Receipts and payments of open documents per currency and week, with the running net position.
WITH docs AS (
    SELECT 'seller' AS side, id, modified_at, is_deleted, balance, type, currency_id, expected_at, due_at FROM seller_invoices
    UNION
    SELECT 'customer', id, modified_at, is_deleted, balance, type, currency_id, expected_at, due_at FROM customer_invoices
), latest AS (
    SELECT * FROM docs QUALIFY modified_at = max(modified_at) OVER (PARTITION BY side, id)
), weeks AS (
    SELECT r.code AS currency_code, CAST(date_trunc('week', coalesce(expected_at, due_at)) AS DATE) AS week_start,
        coalesce(sum(CASE WHEN type = 1 THEN -abs(balance) ELSE balance END) FILTER (side = 'customer'), 0) AS receipts,
        coalesce(sum(CASE WHEN type = 1 THEN -abs(balance) ELSE balance END) FILTER (side = 'seller'), 0) AS payments
    FROM latest LEFT JOIN registry r ON r.entity_id = currency_id
    WHERE latest.is_deleted = false AND balance <> 0 AND coalesce(expected_at, due_at) IS NOT NULL
    GROUP BY ALL
)
SELECT *, receipts - payments AS net,
    sum(receipts - payments) OVER (PARTITION BY currency_code ORDER BY week_start) AS running_net
FROM weeks
