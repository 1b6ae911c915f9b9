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
rows_ AS (SELECT * FROM typed WHERE station_id IS NOT NULL AND collected_on IS NOT NULL AND sale_price IS NOT NULL),
latest AS (SELECT CAST(date_trunc('week', max(collected_on)) AS DATE) AS week FROM rows_),
agg AS (
    SELECT r.state, r.product, r.station_id, (CAST(sum(CAST(r.sale_price AS DECIMAL(18,6))) AS DOUBLE) / NULLIF(count(r.sale_price), 0)) AS avg_price
    FROM rows_ r, latest l WHERE CAST(date_trunc('week', r.collected_on) AS DATE) = l.week
    GROUP BY ALL
)
SELECT (SELECT week FROM latest) AS week, state, product, position, station_id, avg_price
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY state, product ORDER BY avg_price, station_id) AS INTEGER) AS position FROM agg)
WHERE position <= 3
