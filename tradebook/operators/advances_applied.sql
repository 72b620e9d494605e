-- advances_applied: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH seller AS (
  SELECT * FROM seller_invoices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1
), customer AS (
  SELECT * FROM customer_invoices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1
), docs AS (
  SELECT 'seller' AS side, id, job_id, line_id, merge_code, type, rate, qty, price, additional_usd,
         discount, vat, misc_cost, subtotal, total, paid
  FROM seller WHERE is_deleted = false
  UNION ALL
  SELECT 'customer' AS side, id, job_id, line_id, merge_code, type, rate, qty, price, additional_usd,
         discount, vat, misc_cost, subtotal, total, paid
  FROM customer WHERE is_deleted = false
), inv AS (
  SELECT d.*, l.description, d.additional_usd / d.rate AS add_lc
  FROM docs d LEFT JOIN fuel_lines l ON l.line_id = d.line_id
  WHERE d.type = 0
), deal_candidates AS (
  SELECT 'seller' AS side, coalesce(m.line_seller_id, o.line_seller_id) AS line_seller_id,
         m.buy_price AS price, o.currency_id, o.rate
  FROM (SELECT * FROM margins WHERE is_deleted = false) m
  FULL JOIN (SELECT * FROM line_sellers WHERE is_deleted = false) o ON o.line_seller_id = m.line_seller_id
  UNION ALL
  SELECT 'customer' AS side, line_seller_id, sell_price AS price, currency_id, rate
  FROM margins WHERE is_deleted = false
), deal AS (
  -- The greatest (price, currency, rate) per line-seller, NULL fields ordered lowest.
  SELECT * FROM deal_candidates
  QUALIFY row_number() OVER (PARTITION BY side, line_seller_id
                             ORDER BY price DESC NULLS LAST, currency_id DESC NULLS LAST, rate DESC NULLS LAST) = 1
), pf AS (
  SELECT p.side, p.proforma_id AS id, p.job_id, p.line_id, p.merge_code, l.description, p.qty,
         d.price, d.rate, p.additional_usd / d.rate AS add_lc, p.vat, CAST(NULL AS DOUBLE) AS discount,
         CAST(NULL AS DOUBLE) AS misc_cost, p.subtotal, p.total, p.paid
  FROM proformas p
  JOIN fuel_lines l ON l.line_id = p.line_id AND l.is_deleted = false AND l.is_lost = false
  LEFT JOIN deal d ON d.side = p.side AND d.line_seller_id = p.line_seller_id
  WHERE p.is_deleted = false
), both_kinds AS (
  SELECT 'invoice' AS kind, side, id, job_id, line_id, merge_code, description, qty, price, rate, add_lc,
         vat, discount, misc_cost, subtotal, total, paid
  FROM inv
  UNION ALL
  SELECT 'proforma' AS kind, side, id, job_id, line_id, merge_code, description, qty, price, rate, add_lc,
         vat, discount, misc_cost, subtotal, total, paid
  FROM pf
), weighted AS (
  SELECT *, merge_code IS NOT NULL AS merged,
         CASE WHEN merge_code IS NOT NULL THEN qty / NULLIF(sum(qty) OVER grp, 0) END AS weight
  FROM both_kinds
  WINDOW grp AS (PARTITION BY kind, side, job_id, merge_code, CASE WHEN merge_code IS NULL THEN id END)
), allocated AS (
  SELECT *,
    CASE WHEN merged THEN (CASE WHEN add_lc IS NOT NULL AND add_lc <> 0 THEN add_lc ELSE max(add_lc) OVER run END) * weight
         ELSE add_lc END AS a_add,
    CASE WHEN merged THEN (CASE WHEN vat IS NOT NULL AND vat <> 0 THEN vat ELSE max(vat) OVER run END) * weight
         ELSE vat END AS a_vat,
    CASE WHEN merged THEN (CASE WHEN discount IS NOT NULL AND discount <> 0 THEN discount ELSE max(discount) OVER run END) * weight
         ELSE discount END AS a_disc,
    CASE WHEN paid IS NOT NULL AND paid <> 0 THEN paid ELSE max(paid) OVER run END AS p
  FROM weighted
  WINDOW run AS (PARTITION BY kind, side, job_id, merge_code, CASE WHEN merge_code IS NULL THEN id END
                 ORDER BY description COLLATE "C" ASC NULLS FIRST, id ASC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), rebuilt AS (
  SELECT *,
    coalesce(price * qty, 0) + coalesce(a_add, 0) + coalesce(misc_cost / rate, 0) - coalesce(a_disc, 0) AS rs,
    coalesce(price * qty, 0) + coalesce(a_add, 0) + coalesce(misc_cost / rate, 0) - coalesce(a_disc, 0)
      + coalesce(a_vat, 0) AS rt
  FROM allocated
), settled AS (
  -- Proformas keep their stored subtotal and total unless merged; invoices use the rebuilt ones.
  SELECT *,
    CASE WHEN kind = 'proforma' AND NOT merged THEN subtotal ELSE rs END AS s,
    CASE WHEN kind = 'proforma' AND NOT merged THEN total ELSE rt END AS t
  FROM rebuilt
), netted AS (
  SELECT *,
    CASE WHEN merged THEN (CASE WHEN s = 0 THEN 0.0 ELSE s / NULLIF(sum(s) OVER grp, 0) END) END AS share,
    CASE WHEN merged THEN
           CASE WHEN t = 0 THEN 0.0
                ELSE (p - p * (sum(t) OVER grp - sum(s) OVER grp) / NULLIF(sum(t) OVER grp, 0))
                     * (CASE WHEN s = 0 THEN 0.0 ELSE s / NULLIF(sum(s) OVER grp, 0) END) END
         ELSE CASE WHEN total = 0 THEN 0.0 ELSE paid - paid * (total - subtotal) / total END
    END AS net_paid
  FROM settled
  WINDOW grp AS (PARTITION BY kind, side, job_id, merge_code, CASE WHEN merge_code IS NULL THEN id END)
), advances AS (
  SELECT side, line_id, sum(net_paid) AS line_advance FROM netted WHERE kind = 'proforma' GROUP BY side, line_id
), invoices AS (
  SELECT n.*, a.line_advance FROM netted n
  LEFT JOIN advances a ON a.side = n.side AND a.line_id = n.line_id
  WHERE n.kind = 'invoice'
), pooled AS (
  SELECT *,
    CASE WHEN rt = 0 THEN 0.0
         WHEN merged THEN sum(coalesce(line_advance, 0.0)) OVER grp * coalesce(share, 0.0)
         ELSE coalesce(line_advance, 0.0) END AS advance
  FROM invoices
  WINDOW grp AS (PARTITION BY side, job_id, merge_code, CASE WHEN merge_code IS NULL THEN id END)
)
SELECT side, id, job_id, line_id, merge_code, net_paid, advance, coalesce(net_paid, 0.0) + advance AS paid_with_advance
FROM pooled
