-- Names of the legacy ledgers and the master-data row each one means.
WITH names AS (
    SELECT 'customer' AS kind, customer AS name FROM legacy_sales
    UNION ALL SELECT 'seller', seller FROM legacy_purchases
    UNION ALL SELECT 'supplier', supplier FROM legacy_sales
    UNION ALL SELECT 'supplier', supplier FROM legacy_purchases
    UNION ALL SELECT 'vessel', vessel FROM legacy_sales
    UNION ALL SELECT 'vessel', vessel FROM legacy_purchases
    UNION ALL SELECT 'port', port FROM legacy_sales
    UNION ALL SELECT 'port', port FROM legacy_purchases
), used AS (
    SELECT kind, name, count(*) AS legacy_rows FROM names WHERE name IS NOT NULL GROUP BY kind, name
)
SELECT u.kind, u.name, u.legacy_rows, count(r.entity_id) AS candidates,
    coalesce(min(r.entity_id) FILTER (r.is_deleted = false), min(r.entity_id)) AS entity_id
FROM used u LEFT JOIN registry r ON r.kind = u.kind
    AND regexp_replace(trim(lower(r.name), ' '), ' +', ' ', 'g') = regexp_replace(trim(lower(u.name), ' '), ' +', ' ', 'g')
GROUP BY u.kind, u.name, u.legacy_rows
