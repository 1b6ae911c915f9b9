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
prices AS (
    SELECT station_id, product, CAST(date_trunc('month', collected_on) AS DATE) AS month, avg(sale_price) AS price FROM typed
    WHERE station_id IS NOT NULL AND product IS NOT NULL AND collected_on IS NOT NULL AND sale_price > 0 GROUP BY ALL
),
means AS (SELECT product, month, avg(price) AS avg_price FROM prices GROUP BY ALL),
matched AS (
    SELECT a.product, a.month, count(*) AS stations, avg(a.price) / avg(b.price) AS price_ratio
    FROM prices a JOIN prices b ON a.station_id = b.station_id AND a.product = b.product AND b.month = a.month - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT m.product, m.month, m.avg_price, p.avg_price AS prev_avg_price, m.avg_price / p.avg_price AS total_ratio,
       coalesce(s.stations, 0) AS matched_stations, s.price_ratio, m.avg_price / p.avg_price / s.price_ratio AS sample_ratio
FROM means m JOIN means p ON m.product = p.product AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN matched s ON s.product = m.product AND s.month = m.month
