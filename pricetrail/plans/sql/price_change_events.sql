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
history AS (
    SELECT region, state, city, station_name, station_id, street, street_number, address_extra, district, postal_code, product, collected_on, sale_price, purchase_price, unit, brand,
           prev_sale_price, prev_collected_on,
           CAST(date_diff('day', prev_collected_on, collected_on) AS INTEGER) AS days_since_prev,
           CAST(year(collected_on) AS INTEGER) AS year, CAST(month(collected_on) AS INTEGER) AS month
    FROM (SELECT *,
                 lag(sale_price) OVER series AS prev_sale_price,
                 lag(collected_on) OVER series AS prev_collected_on
          FROM typed
          WINDOW series AS (PARTITION BY station_id, product ORDER BY collected_on ASC NULLS FIRST, sale_price ASC NULLS LAST, region ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST, station_name ASC NULLS LAST, street ASC NULLS LAST, street_number ASC NULLS LAST, address_extra ASC NULLS LAST, district ASC NULLS LAST, postal_code ASC NULLS LAST, purchase_price ASC NULLS LAST, unit ASC NULLS LAST, brand ASC NULLS LAST))
),
changes AS (
    SELECT station_id, product, collected_on, prev_collected_on, prev_sale_price, sale_price,
           sale_price - prev_sale_price AS change,
           CASE WHEN prev_sale_price = 0 THEN NULL
                ELSE 100.0 * (sale_price - prev_sale_price) / prev_sale_price END AS change_pct
    FROM history
    WHERE sale_price IS NOT NULL AND prev_sale_price IS NOT NULL AND sale_price <> prev_sale_price
)
SELECT * FROM changes
