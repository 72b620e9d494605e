-- exchange_gains: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH docs AS (
  SELECT 'seller' AS side, id, currency_id, rate, type, paid, balance, settled_at, created_at, is_deleted FROM (SELECT * FROM seller_invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
  UNION ALL
  SELECT 'customer', id, currency_id, rate, type, paid, balance, settled_at, created_at, is_deleted FROM (SELECT * FROM customer_invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
), floating AS (
  SELECT d.*, r.code FROM docs d JOIN registry r ON r.entity_id = d.currency_id
  WHERE d.is_deleted = false AND d.rate IS NOT NULL AND r.code NOT IN ('USD', 'AED')
), parts AS (
  SELECT side, id, code, rate,
    (SELECT arg_max(o.rate, (o.created_at, o.rate)) FROM floating o WHERE o.code = f.code AND CAST(o.created_at AS DATE) <= CAST(f.settled_at AS DATE)) AS settled_rate,
    (SELECT arg_max(o.rate, (o.created_at, o.rate)) FROM floating o WHERE o.code = f.code AND CAST(o.created_at AS DATE) <= DATE '2025-12-31') AS open_rate,
    CASE WHEN type = 1 THEN -abs(paid) ELSE paid END AS paid,
    CASE WHEN type = 1 THEN -abs(balance) ELSE balance END AS balance,
    CASE side WHEN 'seller' THEN -1 ELSE 1 END AS sign
  FROM floating f
)
SELECT side, id, code AS currency_code, coalesce(paid * (settled_rate - rate) * sign, 0) AS realised_usd,
  coalesce(balance * (open_rate - rate) * sign, 0) AS unrealised_usd
FROM parts
