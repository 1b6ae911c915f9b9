WITH copies AS (
    SELECT source_file, count(*) AS n FROM price_observations GROUP BY ALL
)
SELECT source_file, sum(n) AS total_rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows
FROM (SELECT source_file, count(*) AS n FROM price_observations
      GROUP BY source_file, region, state, city, station_name, station_id, street, street_number, address_extra,
               district, postal_code, product, collected_on, sale_price, purchase_price, unit, brand)
GROUP BY source_file
