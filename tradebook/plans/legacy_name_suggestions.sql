-- legacy_name_suggestions: reference result in DuckDB SQL over the raw tables, used to test the Spark job.
WITH used AS (
  SELECT DISTINCT kind, name FROM (
    SELECT unnest(['customer', 'supplier', 'vessel', 'port']) AS kind, unnest([customer, supplier, vessel, port]) AS name FROM legacy_sales
    UNION ALL
    SELECT unnest(['seller', 'supplier', 'vessel', 'port']), unnest([seller, supplier, vessel, port]) FROM legacy_purchases
  ) WHERE name IS NOT NULL
), spelled AS (
  SELECT kind, name, regexp_replace(trim(lower(name)), ' +', ' ', 'g') AS spelling FROM used
), known AS (
  SELECT kind, entity_id, regexp_replace(trim(lower(name)), ' +', ' ', 'g') AS spelling FROM registry WHERE name IS NOT NULL
), own AS (
  SELECT *, list_distinct([spelling[i:i + 2] FOR i IN range(1, length(spelling) - 1)]) AS runs
  FROM spelled s WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = s.kind AND k.spelling = s.spelling)
), theirs AS (
  SELECT *, list_distinct([spelling[i:i + 2] FOR i IN range(1, length(spelling) - 1)]) AS runs FROM known
), alike AS (
  SELECT o.kind, o.name, t.entity_id, len(list_intersect(o.runs, t.runs)) AS shared, len(o.runs) + len(t.runs) AS every
  FROM own o JOIN theirs t ON t.kind = o.kind
)
SELECT kind, name, entity_id, shared / (every - shared) AS similarity,
  row_number() OVER (PARTITION BY kind, name ORDER BY shared / (every - shared) DESC, entity_id) AS rank
FROM alike WHERE shared > 0 AND shared / (every - shared) >= 0.3
