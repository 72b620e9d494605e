-- current_seller_invoices: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
SELECT * FROM seller_invoices
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1
