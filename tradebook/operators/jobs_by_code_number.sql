-- jobs_by_code_number: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH parsed AS (
  SELECT job_id, code,
         CASE WHEN regexp_full_match(substr(rtrim(code), 2), '[0-9]+')
              THEN TRY_CAST(substr(rtrim(code), 2) AS BIGINT) END AS code_number
  FROM jobs
)
SELECT job_id, code, code_number,
       row_number() OVER (ORDER BY code_number DESC NULLS LAST, job_id ASC) AS position
FROM parsed
