-- line_stages: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
SELECT line_id, job_id,
  CASE WHEN is_booked = true AND is_nominated = true AND coalesce(is_delivered, false) = false THEN 'open'
       WHEN is_booked = true AND is_nominated = true AND (is_delivered = true OR is_cancelled = true) THEN 'realised'
  END AS stage
FROM fuel_lines WHERE is_deleted = false AND is_lost = false
