-- line_tonnes: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
SELECT l.line_id, g.code AS grade_group, l.unit,
       CASE WHEN g.code = 'GO' THEN CASE l.unit WHEN 0 THEN l.qty_min WHEN 1 THEN (sign(l.qty_min * 0.001) * floor(abs(l.qty_min * 0.001) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 2 THEN (sign(l.qty_min * 0.00085) * floor(abs(l.qty_min * 0.00085) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 3 THEN (sign(l.qty_min * 0.0038641765) * floor(abs(l.qty_min * 0.0038641765) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 4 THEN (sign(l.qty_min * 0.85) * floor(abs(l.qty_min * 0.85) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 5 THEN (sign(l.qty_min * 0.0032) * floor(abs(l.qty_min * 0.0032) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 6 THEN (sign(l.qty_min * 0.134) * floor(abs(l.qty_min * 0.134) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 7 THEN (sign(l.qty_min * 0.85) * floor(abs(l.qty_min * 0.85) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) END WHEN g.code = 'FO' THEN CASE l.unit WHEN 0 THEN l.qty_min WHEN 1 THEN (sign(l.qty_min * 0.001) * floor(abs(l.qty_min * 0.001) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 2 THEN (sign(l.qty_min * 0.00094) * floor(abs(l.qty_min * 0.00094) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 3 THEN (sign(l.qty_min * 0.0042733246) * floor(abs(l.qty_min * 0.0042733246) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 4 THEN (sign(l.qty_min * 0.94) * floor(abs(l.qty_min * 0.94) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 5 THEN (sign(l.qty_min * 0.0037) * floor(abs(l.qty_min * 0.0037) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 6 THEN (sign(l.qty_min * 0.157) * floor(abs(l.qty_min * 0.157) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 7 THEN (sign(l.qty_min * 0.94) * floor(abs(l.qty_min * 0.94) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) END ELSE l.qty_min END AS qty_min_mt,
       CASE WHEN g.code = 'GO' THEN CASE l.unit WHEN 0 THEN l.qty_max WHEN 1 THEN (sign(l.qty_max * 0.001) * floor(abs(l.qty_max * 0.001) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 2 THEN (sign(l.qty_max * 0.00085) * floor(abs(l.qty_max * 0.00085) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 3 THEN (sign(l.qty_max * 0.0038641765) * floor(abs(l.qty_max * 0.0038641765) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 4 THEN (sign(l.qty_max * 0.85) * floor(abs(l.qty_max * 0.85) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 5 THEN (sign(l.qty_max * 0.0032) * floor(abs(l.qty_max * 0.0032) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 6 THEN (sign(l.qty_max * 0.134) * floor(abs(l.qty_max * 0.134) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 7 THEN (sign(l.qty_max * 0.85) * floor(abs(l.qty_max * 0.85) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) END WHEN g.code = 'FO' THEN CASE l.unit WHEN 0 THEN l.qty_max WHEN 1 THEN (sign(l.qty_max * 0.001) * floor(abs(l.qty_max * 0.001) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 2 THEN (sign(l.qty_max * 0.00094) * floor(abs(l.qty_max * 0.00094) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 3 THEN (sign(l.qty_max * 0.0042733246) * floor(abs(l.qty_max * 0.0042733246) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 4 THEN (sign(l.qty_max * 0.94) * floor(abs(l.qty_max * 0.94) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 5 THEN (sign(l.qty_max * 0.0037) * floor(abs(l.qty_max * 0.0037) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 6 THEN (sign(l.qty_max * 0.157) * floor(abs(l.qty_max * 0.157) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) WHEN 7 THEN (sign(l.qty_max * 0.94) * floor(abs(l.qty_max * 0.94) * 10000 + 0.5 + 1e-6) / 10000 + 0.0) END ELSE l.qty_max END AS qty_max_mt
FROM fuel_lines l
LEFT JOIN registry f ON f.entity_id = l.fuel_id
LEFT JOIN registry g ON g.entity_id = f.group_id
WHERE l.is_deleted = false AND coalesce(l.is_lost, false) = false
