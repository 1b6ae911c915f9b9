WITH spellings AS (
    SELECT station_id, count(*) AS n FROM price_observations WHERE station_id IS NOT NULL GROUP BY station_id
)
SELECT regexp_replace(station_id, '[^0-9]', '', 'g') AS digits, list_sort(list(station_id)) AS spellings, sum(n) AS rows
FROM spellings GROUP BY 1 HAVING count(*) >= 2
