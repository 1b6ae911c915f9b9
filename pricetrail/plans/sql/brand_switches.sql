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
switches AS (
    SELECT station_id, collected_on AS changed_on, prev_brand AS from_brand, brand AS to_brand
    FROM (SELECT *, lag(brand) OVER w AS prev_brand, row_number() OVER w AS position
          FROM typed WHERE station_id IS NOT NULL AND collected_on IS NOT NULL
          WINDOW w AS (PARTITION BY station_id ORDER BY collected_on, region ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST, station_name ASC NULLS LAST, street ASC NULLS LAST, street_number ASC NULLS LAST, address_extra ASC NULLS LAST, district ASC NULLS LAST, postal_code ASC NULLS LAST, brand ASC NULLS LAST, product ASC NULLS LAST, sale_price ASC NULLS LAST))
    WHERE position > 1 AND brand IS DISTINCT FROM prev_brand
)
SELECT * FROM switches
