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
weekly AS (
    SELECT CAST(date_trunc('week', collected_on) AS DATE) AS time, product, (CAST(sum(CAST(sale_price AS DECIMAL(18,6))) AS DOUBLE) / NULLIF(count(sale_price), 0)) AS avg_price
    FROM typed WHERE product IN ('DIESEL', 'DIESEL S10', 'GASOLINA', 'GASOLINA ADITIVADA') GROUP BY ALL
)
SELECT product, max(time) AS week, arg_max(avg_price, time) AS avg_price
FROM weekly WHERE time IS NOT NULL AND avg_price IS NOT NULL
GROUP BY product
