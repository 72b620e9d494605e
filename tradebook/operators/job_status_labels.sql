-- job_status_labels: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
SELECT job_id, status,
  CASE status WHEN 0 THEN 'Draft' WHEN 100 THEN 'Raised By Client' WHEN 200 THEN 'Sent For Approval'
    WHEN 300 THEN 'Rejected' WHEN 400 THEN 'Approved' WHEN 500 THEN 'PreApproved' WHEN 600 THEN 'Auction'
    WHEN 700 THEN 'Partly Booked' WHEN 800 THEN 'Booked' WHEN 900 THEN 'Partly Delivered'
    WHEN 1000 THEN 'Delivered' WHEN 1500 THEN 'Lost Stem' WHEN 9000 THEN 'Cancelled'
    WHEN 10000 THEN 'Invoiced' WHEN 15000 THEN 'Closed' END AS aging_label,
  CASE status WHEN 0 THEN 'Draft' WHEN 100 THEN 'RaisedByClient' WHEN 200 THEN 'Pending Credit Approval'
    WHEN 300 THEN 'Rejected' WHEN 400 THEN 'Credit Approved' WHEN 500 THEN 'PreApproved' WHEN 600 THEN 'Auction'
    WHEN 650 THEN 'PartlyBooked' WHEN 700 THEN 'PartlyBooked' WHEN 800 THEN 'Booked'
    WHEN 900 THEN 'PartlyDelivered' WHEN 1000 THEN 'Delivered' WHEN 1500 THEN 'LostStem'
    WHEN 9000 THEN 'Cancelled' WHEN 10000 THEN 'Invoiced' WHEN 15000 THEN 'Closed' END AS ledger_label,
  CASE status WHEN 0 THEN 'Draft' WHEN 100 THEN 'Raised By Client' WHEN 200 THEN 'Pending Credit Approval'
    WHEN 300 THEN 'Credit Rejected' WHEN 400 THEN 'Credit Approved' WHEN 500 THEN 'PreApproved'
    WHEN 600 THEN 'Auction' WHEN 650 THEN 'Partly Booked' WHEN 700 THEN 'Partly Booked'
    WHEN 800 THEN 'Booked' WHEN 900 THEN 'Partly Delivered' WHEN 1000 THEN 'Delivered'
    WHEN 1500 THEN 'Lost Stem' WHEN 9000 THEN 'Cancelled Stem' WHEN 10000 THEN 'Invoiced'
    WHEN 15000 THEN 'Closed' END AS management_label
FROM jobs
