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
    SELECT product, CAST(date_trunc('week', collected_on) AS DATE) AS week, sale_price FROM typed
    WHERE collected_on IS NOT NULL AND sale_price IS NOT NULL AND product IN ('DIESEL', 'DIESEL S10', 'ETANOL', 'GASOLINA', 'GASOLINA ADITIVADA', 'GNV')
),
weeks AS (SELECT DISTINCT product, week FROM rows_)
SELECT w.week, w.product, count(*) AS rows, (CAST(sum(CAST(r.sale_price AS DECIMAL(18,6))) AS DOUBLE) / NULLIF(count(r.sale_price), 0)) AS rolling_avg
FROM weeks w JOIN rows_ r ON r.product = w.product AND r.week BETWEEN w.week - INTERVAL 21 DAY AND w.week
GROUP BY ALL
