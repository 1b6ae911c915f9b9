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
last AS (
    SELECT station_id, max(collected_on) AS last_seen FROM typed
    WHERE collected_on IS NOT NULL AND station_id IS NOT NULL GROUP BY station_id
)
SELECT station_id, last_seen,
       CAST(date_diff('day', last_seen, (SELECT max(collected_on) FROM typed)) AS INTEGER) AS days_unseen
FROM last
WHERE date_diff('day', last_seen, (SELECT max(collected_on) FROM typed)) > 90
