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
days AS (
    SELECT * FROM typed WHERE station_id IS NOT NULL AND collected_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, collected_on ORDER BY region ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST, station_name ASC NULLS LAST, street ASC NULLS LAST, street_number ASC NULLS LAST, address_extra ASC NULLS LAST, district ASC NULLS LAST, postal_code ASC NULLS LAST, brand ASC NULLS LAST) = 1
),
marked AS (
    SELECT *, {'region': region, 'state': state, 'city': city, 'station_name': station_name, 'street': street, 'street_number': street_number, 'address_extra': address_extra, 'district': district, 'postal_code': postal_code, 'brand': brand} AS attributes,
           row_number() OVER (PARTITION BY station_id ORDER BY collected_on) AS day_number
    FROM days
),
starts AS (
    SELECT * FROM marked
    QUALIFY day_number = 1 OR attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY station_id ORDER BY collected_on)
)
SELECT region, state, city, station_name, station_id, street, street_number, address_extra, district, postal_code, brand,
       collected_on AS valid_from, CAST(lead(collected_on) OVER later - 1 AS DATE) AS valid_to,
       lead(collected_on) OVER later IS NULL AS is_current
FROM starts WINDOW later AS (PARTITION BY station_id ORDER BY collected_on)
