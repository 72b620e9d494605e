-- purchase_price_benchmark: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH prices AS (
  SELECT line_seller_id, arg_max(buy_price_usd, margin_id) AS price FROM margins
  WHERE is_deleted = false AND buy_price_usd IS NOT NULL GROUP BY line_seller_id
), bought AS (
  SELECT n.nomination_id, n.booked_at, n.qty_max, l.fuel_id, l.unit, p.price
  FROM nominations n
  JOIN line_sellers ls ON ls.line_seller_id = n.line_seller_id
  JOIN fuel_lines l ON l.line_id = ls.line_id
  JOIN prices p ON p.line_seller_id = n.line_seller_id
  WHERE n.is_deleted = false AND n.is_booked AND n.booked_at IS NOT NULL AND l.fuel_id IS NOT NULL AND l.unit IS NOT NULL
)
SELECT b.nomination_id, any_value(b.price) AS price_usd, count(o.nomination_id) AS peers, median(o.price) AS benchmark_usd,
  (any_value(b.price) - median(o.price)) * any_value(b.qty_max) AS excess_usd
FROM bought b
LEFT JOIN bought o ON o.fuel_id = b.fuel_id AND o.unit = b.unit AND o.booked_at < b.booked_at AND o.booked_at >= b.booked_at - INTERVAL 720 HOUR
GROUP BY b.nomination_id
