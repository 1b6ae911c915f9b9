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
rows_ AS (SELECT * FROM typed WHERE station_id IS NOT NULL AND collected_on IS NOT NULL),
spans AS (SELECT station_id, min(collected_on) AS first_seen, max(collected_on) AS last_seen FROM rows_ GROUP BY station_id),
halves AS (SELECT DISTINCT CAST(year(collected_on) AS VARCHAR) || CASE WHEN month(collected_on) <= 6 THEN '_01' ELSE '_02' END AS half_year FROM rows_)
SELECT h.half_year,
       (SELECT count(*) FROM spans WHERE CAST(year(first_seen) AS VARCHAR) || CASE WHEN month(first_seen) <= 6 THEN '_01' ELSE '_02' END = h.half_year) AS entries,
       (SELECT count(*) FROM spans WHERE CAST(year(last_seen) AS VARCHAR) || CASE WHEN month(last_seen) <= 6 THEN '_01' ELSE '_02' END = h.half_year) AS exits
FROM halves h
