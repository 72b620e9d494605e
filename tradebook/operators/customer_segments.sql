-- customer_segments: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
SELECT c.entity_id AS customer_id, g.name AS group_name,
       CASE WHEN g.name = 'Meridian House' THEN 'Meridian House'
            WHEN g.name IN ('Cargo deals', 'Cargo Deals', 'Cargo deal', 'Cargo Deal') THEN 'Cargo Deals'
            ELSE '3rd Party' END AS segment
FROM registry c LEFT JOIN registry g ON g.entity_id = c.group_id
WHERE c.kind = 'customer'
