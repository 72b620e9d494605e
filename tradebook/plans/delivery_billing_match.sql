-- Delivered lines next to the quantities that invoices of both sides bill for them.
WITH seller AS (
    SELECT line_id, sum(qty) AS qty FROM (
        SELECT DISTINCT id, line_id, qty, type, is_deleted, modified_at FROM seller_invoices
        QUALIFY modified_at = max(modified_at) OVER (PARTITION BY id)
    ) WHERE type = 0 AND is_deleted = false GROUP BY line_id
), customer AS (
    SELECT line_id, sum(qty) AS qty FROM (
        SELECT DISTINCT id, line_id, qty, type, is_deleted, modified_at FROM customer_invoices
        QUALIFY modified_at = max(modified_at) OVER (PARTITION BY id)
    ) WHERE type = 0 AND is_deleted = false GROUP BY line_id
), delivered AS (
    SELECT l.line_id, l.job_id, CAST(min(d.delivered_at) AS DATE) AS delivered_date,
        CASE WHEN count(*) = count(*) FILTER (d.unit = l.unit) THEN sum(d.qty) END AS delivered_qty
    FROM fuel_lines l JOIN deliveries d ON d.line_id = l.line_id
    WHERE l.is_deleted = false AND d.is_deleted = false
    GROUP BY l.line_id, l.job_id
)
SELECT d.*, s.qty AS seller_qty, c.qty AS customer_qty,
    CASE WHEN s.line_id IS NOT NULL AND c.line_id IS NOT NULL THEN 'both' WHEN s.line_id IS NOT NULL THEN 'seller only'
        WHEN c.line_id IS NOT NULL THEN 'customer only' ELSE 'none' END AS billing
FROM delivered d LEFT JOIN seller s ON s.line_id = d.line_id LEFT JOIN customer c ON c.line_id = d.line_id
