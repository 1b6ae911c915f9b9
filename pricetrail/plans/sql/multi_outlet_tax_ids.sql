WITH addresses AS (
    SELECT station_id, state, city, street, street_number, postal_code, count(*) AS n
    FROM price_observations WHERE station_id IS NOT NULL
    GROUP BY ALL
)
SELECT station_id, count(*) AS addresses, sum(n) AS rows, count(DISTINCT state) AS states
FROM addresses GROUP BY station_id HAVING count(*) >= 2
