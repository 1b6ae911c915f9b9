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
)
SELECT CAST(date_trunc('week', collected_on) AS DATE) AS week, product, count(*) AS n, min(sale_price) AS min_price, max(sale_price) AS max_price,
       (CAST(sum(CAST(sale_price AS DECIMAL(18,6))) AS DOUBLE) / NULLIF(count(sale_price), 0)) AS avg_price, stddev_samp(sale_price) AS stddev_price, median(sale_price) AS median_price
FROM typed WHERE collected_on IS NOT NULL AND sale_price IS NOT NULL GROUP BY ALL
