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
rows_ AS (
    SELECT * FROM typed
    WHERE station_id IS NOT NULL AND product IS NOT NULL AND collected_on IS NOT NULL AND sale_price IS NOT NULL
),
latest AS (SELECT station_id, product, max(collected_on) AS latest_on FROM rows_ GROUP BY ALL)
SELECT l.station_id, l.product, l.latest_on, (CAST(sum(CAST(r.sale_price AS DECIMAL(18,6))) AS DOUBLE) / NULLIF(count(r.sale_price), 0)) AS latest_price, count(*) AS rows_on_day
FROM latest l JOIN rows_ r ON r.station_id = l.station_id AND r.product = l.product AND r.collected_on = l.latest_on
GROUP BY ALL
