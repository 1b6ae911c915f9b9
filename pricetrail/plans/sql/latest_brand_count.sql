WITH typed AS (
    SELECT source_file, region, state, city, station_name, station_id, street, street_number,
           address_extra, district, postal_code, product,
           CASE WHEN regexp_full_match(collected_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(collected_on, '%d/%m/%Y') AS DATE) END AS collected_on,
           CASE WHEN regexp_full_match(replace(sale_price, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(replace(sale_price, ',', '.') AS DOUBLE) END AS sale_price,
           CASE WHEN regexp_full_match(replace(purchase_price, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(replace(purchase_price, ',', '.') AS DOUBLE) END AS purchase_price,
           unit, brand
    FROM price_observations
),
by_year AS (
    SELECT CAST(date_trunc('year', collected_on) AS DATE) AS time, brand, count(DISTINCT station_id) AS stations
    FROM typed WHERE brand IN ('BRANCA', 'IPIRANGA', 'RAIZEN', 'VIBRA ENERGIA', 'PETROBRAS DISTRIBUIDORA S.A.') GROUP BY ALL
)
SELECT brand, CAST(year(max(time)) AS INTEGER) AS year, arg_max(stations, time) AS stations
FROM by_year WHERE time IS NOT NULL
GROUP BY brand
