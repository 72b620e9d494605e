-- customer_proforma_lines: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH deal_candidates AS (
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
  SELECT p.side, p.proforma_id AS id, p.job_id, p.line_id, p.number, p.merge_code, l.description, p.qty,
         d.price, d.currency_id, d.rate, p.additional_usd / d.rate AS add_lc, p.vat, CAST(NULL AS DOUBLE) AS discount,
         CAST(NULL AS DOUBLE) AS misc_cost, p.subtotal, p.total, p.paid
  FROM proformas p
  JOIN fuel_lines l ON l.line_id = p.line_id AND l.is_deleted = false AND l.is_lost = false
  LEFT JOIN deal d ON d.side = p.side AND d.line_seller_id = p.line_seller_id
  WHERE p.is_deleted = false
), weighted AS (
  SELECT *, merge_code IS NOT NULL AS merged,
         CASE WHEN merge_code IS NOT NULL THEN qty / NULLIF(sum(qty) OVER grp, 0) END AS weight
  FROM pf
  WHERE side = 'customer'
  WINDOW grp AS (PARTITION BY side, job_id, merge_code, CASE WHEN merge_code IS NULL THEN id END)
), allocated AS (
  SELECT *,
    CASE WHEN merged THEN (CASE WHEN add_lc IS NOT NULL AND add_lc <> 0 THEN add_lc ELSE max(add_lc) OVER run END) * weight
         ELSE add_lc END AS a_add,
    CASE WHEN merged THEN (CASE WHEN vat IS NOT NULL AND vat <> 0 THEN vat ELSE max(vat) OVER run END) * weight
         ELSE vat END AS a_vat,
    CASE WHEN paid IS NOT NULL AND paid <> 0 THEN paid ELSE max(paid) OVER run END AS p
  FROM weighted
  WINDOW run AS (PARTITION BY side, job_id, merge_code, CASE WHEN merge_code IS NULL THEN id END
                 ORDER BY description COLLATE "C" ASC NULLS FIRST, id ASC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), settled AS (
  SELECT *,
    CASE WHEN merged THEN coalesce(price * qty, 0) + coalesce(a_add, 0) ELSE subtotal END AS s,
    CASE WHEN merged THEN coalesce(price * qty, 0) + coalesce(a_add, 0) + coalesce(a_vat, 0) ELSE total END AS t
  FROM allocated
)
SELECT id AS proforma_id, side, job_id, line_id, number, merge_code, currency_id, rate, price, qty, weight,
       a_add AS additional, a_vat AS vat, s AS subtotal, t AS total, paid,
       CASE WHEN merged THEN
              CASE WHEN t = 0 THEN 0.0
                   ELSE (p - p * (sum(t) OVER grp - sum(s) OVER grp) / NULLIF(sum(t) OVER grp, 0))
                        * (CASE WHEN s = 0 THEN 0.0 ELSE s / NULLIF(sum(s) OVER grp, 0) END) END
            ELSE CASE WHEN total = 0 THEN 0.0 ELSE paid - paid * (total - subtotal) / total END
       END AS net_paid
FROM settled
WINDOW grp AS (PARTITION BY side, job_id, merge_code, CASE WHEN merge_code IS NULL THEN id END)
