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
agg AS (
    SELECT CAST(year(collected_on) AS INTEGER) AS year, CAST(month(collected_on) AS INTEGER) AS month, state, product, brand,
           (CAST(sum(CAST(sale_price AS DECIMAL(18,6))) AS DOUBLE) / NULLIF(count(sale_price), 0)) AS avg_price
    FROM typed
    WHERE collected_on IS NOT NULL AND sale_price IS NOT NULL AND brand IS NOT NULL AND state IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, b.avg_price AS branca_avg, a.avg_price - b.avg_price AS premium
FROM agg a LEFT JOIN agg b
  ON b.brand = 'BRANCA' AND a.year = b.year AND a.month = b.month AND a.state = b.state
 AND a.product IS NOT DISTINCT FROM b.product
WHERE a.brand <> 'BRANCA'
