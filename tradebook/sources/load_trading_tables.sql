-- load_trading_tables: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
SELECT 'registry' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (t.entity_id IS NULL)) AS rows_kept,
       count(*) FILTER (WHERE t.entity_id IS NULL) AS rows_quarantined
FROM registry t
UNION ALL
SELECT 'jobs' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (t.job_id IS NULL)) AS rows_kept,
       count(*) FILTER (WHERE t.job_id IS NULL) AS rows_quarantined
FROM jobs t
UNION ALL
SELECT 'fuel_lines' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (t.line_id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)))) AS rows_kept,
       count(*) FILTER (WHERE t.line_id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL))) AS rows_quarantined
FROM fuel_lines t
UNION ALL
SELECT 'line_sellers' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (t.line_seller_id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)) OR (t.line_id IS NOT NULL AND t.line_id NOT IN (SELECT line_id FROM fuel_lines WHERE line_id IS NOT NULL)))) AS rows_kept,
       count(*) FILTER (WHERE t.line_seller_id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)) OR (t.line_id IS NOT NULL AND t.line_id NOT IN (SELECT line_id FROM fuel_lines WHERE line_id IS NOT NULL))) AS rows_quarantined
FROM line_sellers t
UNION ALL
SELECT 'margins' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (t.margin_id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)) OR (t.line_seller_id IS NOT NULL AND t.line_seller_id NOT IN (SELECT line_seller_id FROM line_sellers WHERE line_seller_id IS NOT NULL)))) AS rows_kept,
       count(*) FILTER (WHERE t.margin_id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)) OR (t.line_seller_id IS NOT NULL AND t.line_seller_id NOT IN (SELECT line_seller_id FROM line_sellers WHERE line_seller_id IS NOT NULL))) AS rows_quarantined
FROM margins t
UNION ALL
SELECT 'nominations' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (t.nomination_id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)) OR (t.line_seller_id IS NOT NULL AND t.line_seller_id NOT IN (SELECT line_seller_id FROM line_sellers WHERE line_seller_id IS NOT NULL)))) AS rows_kept,
       count(*) FILTER (WHERE t.nomination_id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)) OR (t.line_seller_id IS NOT NULL AND t.line_seller_id NOT IN (SELECT line_seller_id FROM line_sellers WHERE line_seller_id IS NOT NULL))) AS rows_quarantined
FROM nominations t
UNION ALL
SELECT 'deliveries' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (t.delivery_id IS NULL OR (t.line_id IS NOT NULL AND t.line_id NOT IN (SELECT line_id FROM fuel_lines WHERE line_id IS NOT NULL)))) AS rows_kept,
       count(*) FILTER (WHERE t.delivery_id IS NULL OR (t.line_id IS NOT NULL AND t.line_id NOT IN (SELECT line_id FROM fuel_lines WHERE line_id IS NOT NULL))) AS rows_quarantined
FROM deliveries t
UNION ALL
SELECT 'seller_invoices' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (t.id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)) OR (t.line_id IS NOT NULL AND t.line_id NOT IN (SELECT line_id FROM fuel_lines WHERE line_id IS NOT NULL)) OR (t.line_seller_id IS NOT NULL AND t.line_seller_id NOT IN (SELECT line_seller_id FROM line_sellers WHERE line_seller_id IS NOT NULL)))) AS rows_kept,
       count(*) FILTER (WHERE t.id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)) OR (t.line_id IS NOT NULL AND t.line_id NOT IN (SELECT line_id FROM fuel_lines WHERE line_id IS NOT NULL)) OR (t.line_seller_id IS NOT NULL AND t.line_seller_id NOT IN (SELECT line_seller_id FROM line_sellers WHERE line_seller_id IS NOT NULL))) AS rows_quarantined
FROM seller_invoices t
UNION ALL
SELECT 'customer_invoices' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (t.id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)) OR (t.line_id IS NOT NULL AND t.line_id NOT IN (SELECT line_id FROM fuel_lines WHERE line_id IS NOT NULL)) OR (t.line_seller_id IS NOT NULL AND t.line_seller_id NOT IN (SELECT line_seller_id FROM line_sellers WHERE line_seller_id IS NOT NULL)))) AS rows_kept,
       count(*) FILTER (WHERE t.id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)) OR (t.line_id IS NOT NULL AND t.line_id NOT IN (SELECT line_id FROM fuel_lines WHERE line_id IS NOT NULL)) OR (t.line_seller_id IS NOT NULL AND t.line_seller_id NOT IN (SELECT line_seller_id FROM line_sellers WHERE line_seller_id IS NOT NULL))) AS rows_quarantined
FROM customer_invoices t
UNION ALL
SELECT 'proformas' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (t.proforma_id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)) OR (t.line_id IS NOT NULL AND t.line_id NOT IN (SELECT line_id FROM fuel_lines WHERE line_id IS NOT NULL)) OR (t.line_seller_id IS NOT NULL AND t.line_seller_id NOT IN (SELECT line_seller_id FROM line_sellers WHERE line_seller_id IS NOT NULL)))) AS rows_kept,
       count(*) FILTER (WHERE t.proforma_id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)) OR (t.line_id IS NOT NULL AND t.line_id NOT IN (SELECT line_id FROM fuel_lines WHERE line_id IS NOT NULL)) OR (t.line_seller_id IS NOT NULL AND t.line_seller_id NOT IN (SELECT line_seller_id FROM line_sellers WHERE line_seller_id IS NOT NULL))) AS rows_quarantined
FROM proformas t
UNION ALL
SELECT 'misc_costs' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (t.cost_id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)) OR (t.line_seller_id IS NOT NULL AND t.line_seller_id NOT IN (SELECT line_seller_id FROM line_sellers WHERE line_seller_id IS NOT NULL)))) AS rows_kept,
       count(*) FILTER (WHERE t.cost_id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)) OR (t.line_seller_id IS NOT NULL AND t.line_seller_id NOT IN (SELECT line_seller_id FROM line_sellers WHERE line_seller_id IS NOT NULL))) AS rows_quarantined
FROM misc_costs t
UNION ALL
SELECT 'brokerage' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (t.brokerage_id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)) OR (t.line_id IS NOT NULL AND t.line_id NOT IN (SELECT line_id FROM fuel_lines WHERE line_id IS NOT NULL)))) AS rows_kept,
       count(*) FILTER (WHERE t.brokerage_id IS NULL OR (t.job_id IS NOT NULL AND t.job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)) OR (t.line_id IS NOT NULL AND t.line_id NOT IN (SELECT line_id FROM fuel_lines WHERE line_id IS NOT NULL))) AS rows_quarantined
FROM brokerage t
