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
priced AS (
    SELECT * FROM typed
    WHERE station_id IS NOT NULL AND product IS NOT NULL AND collected_on IS NOT NULL AND sale_price IS NOT NULL
),
latest AS (
    SELECT station_id, product, avg(sale_price) AS price FROM priced p
    WHERE collected_on = (SELECT max(collected_on) FROM priced q WHERE q.station_id = p.station_id AND q.product = p.product)
      AND date_diff('day', collected_on, (SELECT max(collected_on) FROM typed)) <= 90
    GROUP BY ALL
),
codes AS (
    SELECT station_id, regexp_replace(postal_code, '[^0-9]', '', 'g') AS code FROM typed
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY collected_on DESC NULLS LAST, region ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST, station_name ASC NULLS LAST, street ASC NULLS LAST, street_number ASC NULLS LAST, address_extra ASC NULLS LAST, district ASC NULLS LAST, postal_code ASC NULLS LAST, brand ASC NULLS LAST) = 1
),
located AS (SELECT l.*, code FROM latest l JOIN codes c ON l.station_id = c.station_id WHERE length(code) = 8),
areas AS (
    SELECT a.station_id, a.product, a.price, left(a.code, digits) AS area, digits, count(*) AS rivals, avg(b.price) AS rivals_avg,
           min(b.price) AS rivals_min, count(*) FILTER (b.price < a.price - 0.000001) AS cheaper_rivals
    FROM located a CROSS JOIN range(1, 9) d(digits)
    JOIN located b ON a.product = b.product AND a.station_id <> b.station_id AND left(a.code, digits) = left(b.code, digits)
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT station_id, product, price, area, rivals, rivals_avg, rivals_min, cheaper_rivals FROM areas
QUALIFY row_number() OVER (PARTITION BY station_id, product ORDER BY digits DESC) = 1
