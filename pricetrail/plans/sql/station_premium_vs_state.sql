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
    SELECT *, CAST(year(collected_on) AS INTEGER) AS year, CAST(month(collected_on) AS INTEGER) AS month
    FROM typed WHERE station_id IS NOT NULL AND collected_on IS NOT NULL AND sale_price IS NOT NULL
),
markets AS (SELECT year, month, state, product, (CAST(sum(CAST(sale_price AS DECIMAL(18,6))) AS DOUBLE) / NULLIF(count(sale_price), 0)) AS state_avg FROM rows_ GROUP BY ALL),
stations_ AS (SELECT year, month, state, product, station_id, (CAST(sum(CAST(sale_price AS DECIMAL(18,6))) AS DOUBLE) / NULLIF(count(sale_price), 0)) AS station_avg FROM rows_ GROUP BY ALL)
SELECT s.*, m.state_avg,
       CASE WHEN m.state_avg = 0 THEN NULL ELSE 100.0 * (s.station_avg / m.state_avg - 1) END AS premium_pct
FROM stations_ s JOIN markets m
  ON s.year = m.year AND s.month = m.month AND s.state IS NOT DISTINCT FROM m.state
 AND s.product IS NOT DISTINCT FROM m.product
