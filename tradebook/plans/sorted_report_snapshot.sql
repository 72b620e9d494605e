-- sorted_report_snapshot: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH register AS (
  SELECT job_id, code AS job_code,
         CASE status WHEN 0 THEN 'Draft' WHEN 100 THEN 'RaisedByClient' WHEN 200 THEN 'Pending Credit Approval'
              WHEN 300 THEN 'Rejected' WHEN 400 THEN 'Credit Approved' WHEN 500 THEN 'PreApproved'
              WHEN 600 THEN 'Auction' WHEN 650 THEN 'PartlyBooked' WHEN 700 THEN 'PartlyBooked'
              WHEN 800 THEN 'Booked' WHEN 900 THEN 'PartlyDelivered' WHEN 1000 THEN 'Delivered'
              WHEN 1500 THEN 'LostStem' WHEN 9000 THEN 'Cancelled' WHEN 10000 THEN 'Invoiced'
              WHEN 15000 THEN 'Closed' END AS job_status,
         CAST(delivery_start_at AS DATE) AS delivery_start_date, is_deleted,
         CASE WHEN delivery_start_at IS NULL THEN 0 ELSE 1 END AS undated_rank,
         CASE WHEN code IS NULL OR length(rtrim(code)) <= 1 THEN 0
              WHEN regexp_full_match(substr(rtrim(code), 2), '[0-9]+') THEN TRY_CAST(substr(rtrim(code), 2) AS BIGINT)
         END AS job_number
  FROM jobs
)
SELECT *, row_number() OVER (ORDER BY undated_rank, delivery_start_date DESC NULLS LAST,
                                      job_number DESC NULLS LAST, job_id) AS position
FROM register
