WITH checks AS (SELECT DISTINCT * FROM quality_checks),
raw AS (
    SELECT regexp_replace(source_file, '\.csv$', '') AS batch, * EXCLUDE (source_file) FROM price_observations
),
cells AS (
    UNPIVOT raw ON COLUMNS(* EXCLUDE (batch)) INTO NAME column_name VALUE value
)
SELECT p.batch, p.column_name AS "column", p.value, count(*) AS rows
FROM cells p JOIN checks c ON c.check_type = 'distinct_values_in_set' AND c.column_name = p.column_name
WHERE NOT list_contains(c.value_set, p.value)
GROUP BY ALL
