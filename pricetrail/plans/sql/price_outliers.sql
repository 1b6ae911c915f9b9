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
rows_ AS (SELECT *, CAST(date_trunc('week', collected_on) AS DATE) AS week FROM typed WHERE collected_on IS NOT NULL AND sale_price IS NOT NULL),
medians AS (SELECT week, state, product, median(sale_price) AS group_median FROM rows_ GROUP BY ALL)
SELECT r.station_id, r.state, r.product, r.collected_on, r.sale_price, m.group_median,
       r.sale_price / m.group_median AS ratio
FROM rows_ r JOIN medians m
  ON r.week = m.week AND r.state IS NOT DISTINCT FROM m.state AND r.product IS NOT DISTINCT FROM m.product
WHERE m.group_median > 0 AND (r.sale_price / m.group_median < 0.5 OR r.sale_price / m.group_median > 2)
