-- brokerage_terms: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
SELECT b.brokerage_id, b.line_id, 'seller' AS side, r.name AS broker_name, c.code AS currency_code,
       b.seller_fee AS fee,
       (sign(CASE WHEN c.code = 'AED' THEN b.seller_fee / 3.6725 ELSE b.seller_fee * b.seller_rate END) * floor(abs(CASE WHEN c.code = 'AED' THEN b.seller_fee / 3.6725 ELSE b.seller_fee * b.seller_rate END) * 100 + 0.5 + 1e-6) / 100 + 0.0) AS fee_usd,
       CASE WHEN b.seller_basis = 0 THEN 'Unit' ELSE 'Lumpsum' END AS basis_label,
       CASE WHEN b.seller_basis = 0 THEN b.seller_unit END AS unit
FROM brokerage b
LEFT JOIN registry r ON r.entity_id = b.seller_broker_id
LEFT JOIN registry c ON c.entity_id = b.seller_currency_id
WHERE b.is_deleted = false AND b.seller_fee IS NOT NULL
UNION ALL
SELECT b.brokerage_id, b.line_id, 'customer' AS side, r.name AS broker_name, c.code AS currency_code,
       b.customer_fee AS fee,
       (sign(CASE WHEN c.code = 'AED' THEN b.customer_fee / 3.6725 ELSE b.customer_fee * b.customer_rate END) * floor(abs(CASE WHEN c.code = 'AED' THEN b.customer_fee / 3.6725 ELSE b.customer_fee * b.customer_rate END) * 100 + 0.5 + 1e-6) / 100 + 0.0) AS fee_usd,
       CASE WHEN b.customer_basis = 0 THEN 'Unit' ELSE 'Lumpsum' END AS basis_label,
       CASE WHEN b.customer_basis = 0 THEN b.customer_unit END AS unit
FROM brokerage b
LEFT JOIN registry r ON r.entity_id = b.customer_broker_id
LEFT JOIN registry c ON c.entity_id = b.customer_currency_id
WHERE b.is_deleted = false AND b.customer_fee IS NOT NULL
