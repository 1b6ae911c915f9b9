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
    SELECT CAST(date_trunc('week', collected_on) AS DATE) AS week, state,
           (CAST(sum(CAST(CASE WHEN product = 'ETANOL' THEN sale_price END AS DECIMAL(18,6))) AS DOUBLE) / NULLIF(count(CASE WHEN product = 'ETANOL' THEN sale_price END), 0)) AS ethanol_avg,
           (CAST(sum(CAST(CASE WHEN product = 'GASOLINA' THEN sale_price END AS DECIMAL(18,6))) AS DOUBLE) / NULLIF(count(CASE WHEN product = 'GASOLINA' THEN sale_price END), 0)) AS gasoline_avg
    FROM typed
    WHERE collected_on IS NOT NULL AND sale_price IS NOT NULL AND product IN ('ETANOL', 'GASOLINA')
    GROUP BY ALL
)
SELECT week, state, ethanol_avg, gasoline_avg,
       CASE WHEN gasoline_avg = 0 THEN NULL ELSE ethanol_avg / gasoline_avg END AS ratio,
       CASE WHEN gasoline_avg = 0 THEN NULL ELSE ethanol_avg / gasoline_avg <= 0.7 END AS ethanol_pays
FROM agg WHERE ethanol_avg IS NOT NULL AND gasoline_avg IS NOT NULL
