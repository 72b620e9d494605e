-- brokerage_totals: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH deals AS (
  SELECT ls.line_id, ls.line_seller_id, ls.currency_id
  FROM line_sellers ls JOIN fuel_lines l ON l.line_id = ls.line_id AND l.seller_id = ls.seller_id
  WHERE ls.is_deleted = false
), maxima AS (
  SELECT d.line_id, max(n.qty_max) AS qty FROM deals d
  JOIN nominations n ON n.line_seller_id = d.line_seller_id AND n.is_deleted = false GROUP BY d.line_id
), offers AS (
  SELECT d.line_id, r.code FROM deals d LEFT JOIN registry r ON r.entity_id = d.currency_id
  QUALIFY row_number() OVER (PARTITION BY d.line_id ORDER BY d.line_seller_id) = 1
), prices AS (
  SELECT d.line_id, r.code FROM deals d
  JOIN margins m ON m.line_seller_id = d.line_seller_id AND m.is_deleted = false
  LEFT JOIN registry r ON r.entity_id = m.currency_id
  QUALIFY row_number() OVER (PARTITION BY d.line_id ORDER BY m.margin_id DESC) = 1
), parts AS (
  SELECT b.*, offers.code AS seller_code, prices.code AS customer_code,
    CASE WHEN seller_basis = 0 THEN seller_fee * maxima.qty ELSE seller_fee END AS seller_base,
    CASE WHEN customer_basis = 0 THEN customer_fee * maxima.qty ELSE customer_fee END AS customer_base
  FROM brokerage b
  LEFT JOIN maxima ON maxima.line_id = b.line_id
  LEFT JOIN offers ON offers.line_id = b.line_id
  LEFT JOIN prices ON prices.line_id = b.line_id
  WHERE b.is_deleted = false
)
SELECT brokerage_id, line_id,
  coalesce(CASE WHEN seller_code = 'AED' THEN seller_base / 3.6725 WHEN seller_code IS NOT NULL THEN seller_base * seller_rate END, 0)
  + coalesce(CASE WHEN customer_code = 'AED' THEN customer_base / 3.6725 WHEN customer_code IS NOT NULL THEN customer_base * customer_rate END, 0) AS brokerage_usd
FROM parts
