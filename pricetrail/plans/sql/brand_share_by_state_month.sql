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
dated AS (SELECT CAST(year(collected_on) AS INTEGER) AS year, CAST(month(collected_on) AS INTEGER) AS month, state, brand, station_id
          FROM typed WHERE collected_on IS NOT NULL),
totals AS (SELECT year, month, state, count(DISTINCT station_id) AS state_stations FROM dated GROUP BY ALL),
brands AS (SELECT year, month, state, brand, count(DISTINCT station_id) AS stations FROM dated GROUP BY ALL)
SELECT b.year, b.month, b.state, b.brand, b.stations, t.state_stations, 100.0 * b.stations / NULLIF(t.state_stations, 0) AS share_pct
FROM brands b JOIN totals t ON b.year = t.year AND b.month = t.month AND b.state IS NOT DISTINCT FROM t.state
