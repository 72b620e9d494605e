-- job_trade_types: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH labelled AS (
  SELECT job_id, CASE trade_type WHEN 0 THEN 'Spot' WHEN 1 THEN 'Contract' END AS label
  FROM fuel_lines WHERE is_deleted = false AND is_lost = false
)
SELECT job_id,
       CASE WHEN count(DISTINCT label) = 1 THEN min(label)
            ELSE string_agg(label, ', ' ORDER BY label COLLATE "C") END AS trade_types
FROM labelled WHERE label IS NOT NULL GROUP BY job_id
