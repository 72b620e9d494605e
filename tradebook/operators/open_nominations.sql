-- open_nominations: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
SELECT n.nomination_id, n.job_id, n.line_seller_id, ls.line_id, n.qty_min, n.qty_max, n.stem_at
FROM nominations n
JOIN line_sellers ls ON ls.line_seller_id = n.line_seller_id AND ls.is_deleted = false
JOIN fuel_lines l ON l.line_id = ls.line_id AND l.is_deleted = false AND l.is_lost = false
     AND l.is_delivered = false AND l.is_cancelled = false
WHERE n.is_deleted = false AND n.is_booked = true AND n.is_nominated = true
