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
days AS (
    SELECT station_id, product, collected_on, min(sale_price) AS price FROM typed
    WHERE station_id IS NOT NULL AND product IS NOT NULL AND collected_on IS NOT NULL AND sale_price IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT *, coalesce(price IS DISTINCT FROM lag(price) OVER series, TRUE) AS starts, lead(collected_on) OVER series AS next_day
    FROM days WINDOW series AS (PARTITION BY station_id, product ORDER BY collected_on)
),
runs AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY station_id, product ORDER BY collected_on) AS run FROM numbered),
spells AS (
    SELECT product, max(next_day) IS NOT NULL AND max(next_day) > max(collected_on) AS finished,
           date_diff('day', min(collected_on), greatest(max(collected_on), max(next_day))) AS days
    FROM runs GROUP BY station_id, product, run
),
lengths AS (
    SELECT product, days, count(*) FILTER (finished) AS ended FROM spells GROUP BY ALL HAVING count(*) FILTER (finished) > 0
),
risks AS (
    SELECT l.product, l.days, count(*) AS at_risk, l.ended
    FROM lengths l JOIN spells s ON l.product = s.product AND s.days >= l.days GROUP BY ALL
)
SELECT product, CAST(days AS INTEGER) AS days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY product ORDER BY days) AS survival
FROM risks
