WITH checks AS (SELECT DISTINCT * FROM quality_checks),
raw AS (
    SELECT regexp_replace(source_file, '\.csv$', '') AS batch, * EXCLUDE (source_file) FROM price_observations
),
cells AS (
    UNPIVOT raw ON COLUMNS(* EXCLUDE (batch)) INTO NAME column_name VALUE value
),
sizes AS (SELECT batch, count(*) AS row_count FROM raw GROUP BY batch),
present AS (SELECT batch, column_name, value FROM cells),
column_checks AS (
    SELECT s.batch, c.check_type AS "check", c.column_name AS "column", s.row_count,
           CASE WHEN c.check_type = 'values_not_null'
                THEN s.row_count - (SELECT count(*) FROM present p WHERE p.batch = s.batch AND p.column_name = c.column_name)
                ELSE (SELECT count(*) FROM present p WHERE p.batch = s.batch AND p.column_name = c.column_name
                        AND NOT list_contains(c.value_set, p.value)) END AS unexpected_count
    FROM sizes s CROSS JOIN checks c
    WHERE c.check_type IN ('values_not_null', 'distinct_values_in_set')
),
table_checks AS (
    SELECT s.batch, c.check_type AS "check", CAST(NULL AS VARCHAR) AS "column", s.row_count,
           CAST(NULL AS BIGINT) AS unexpected_count,
           CASE WHEN c.check_type = 'row_count_between' THEN s.row_count BETWEEN c.min_value AND c.max_value
                ELSE coalesce(string_split(regexp_replace(regexp_replace(l.header_line, '^\x{FEFF}', ''), '[\r\n]+$', ''), ';') = c.column_list, false)
           END AS success
    FROM sizes s CROSS JOIN checks c
    LEFT JOIN landed_files l ON l.name = s.batch || '.csv'
    WHERE c.check_type IN ('row_count_between', 'columns_match_ordered_list')
)
SELECT batch, "check", "column", unexpected_count = 0 AS success, CAST(row_count AS BIGINT) AS row_count,
       CAST(unexpected_count AS BIGINT) AS unexpected_count
FROM column_checks
UNION ALL
SELECT batch, "check", "column", success, CAST(row_count AS BIGINT), unexpected_count FROM table_checks
