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
valid AS (
    SELECT * FROM typed WHERE station_id IS NOT NULL AND collected_on <= DATE '2021-01-03'
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY collected_on DESC, region ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST, station_name ASC NULLS LAST, street ASC NULLS LAST, street_number ASC NULLS LAST, address_extra ASC NULLS LAST, district ASC NULLS LAST, postal_code ASC NULLS LAST, brand ASC NULLS LAST) = 1
)
SELECT t.station_id, t.product, t.collected_on, t.sale_price, t.purchase_price, t.unit, v.region, v.state, v.city, v.station_name,
       v.street, v.street_number, v.address_extra, v.district, v.postal_code, v.brand
FROM typed t LEFT JOIN valid v ON t.station_id = v.station_id
