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
daily AS (
    SELECT station_id, product, collected_on, avg(sale_price) AS price, avg(purchase_price) AS cost
    FROM typed
    WHERE station_id IS NOT NULL AND product IS NOT NULL AND collected_on IS NOT NULL
      AND sale_price IS NOT NULL AND purchase_price IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT product, price - lag(price) OVER series AS price_change, cost - lag(cost) OVER series AS cost_change
    FROM daily WINDOW series AS (PARTITION BY station_id, product ORDER BY collected_on)
)
SELECT product, CASE WHEN cost_change > 0 THEN 'up' ELSE 'down' END AS direction, count(*) AS changes,
       sum(price_change * cost_change) / sum(cost_change * cost_change) AS pass_through
FROM changes WHERE abs(cost_change) >= 0.000001 GROUP BY ALL
