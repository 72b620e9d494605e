-- seller_balance_stream: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
SELECT d.seller_id, count(*) AS open_documents,
  sum(coalesce(CASE WHEN r.code = 'AED' THEN (CASE WHEN d.type = 1 THEN -abs(d.balance) ELSE d.balance END) / 3.6725 ELSE (CASE WHEN d.type = 1 THEN -abs(d.balance) ELSE d.balance END) * d.rate END, 0)) AS balance_usd
FROM (SELECT * FROM seller_invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1) d
LEFT JOIN registry r ON r.entity_id = d.currency_id
WHERE d.is_deleted = false AND d.balance <> 0
GROUP BY d.seller_id
