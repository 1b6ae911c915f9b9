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
merged AS (
    SELECT t.*, CAST(year(collected_on) AS INTEGER) AS year, CAST(month(collected_on) AS INTEGER) AS month, m.ordinal
    FROM typed t JOIN survey_manifest m ON t.source_file = m.name
),
owners AS (
    SELECT year, month, max(ordinal) AS ordinal FROM merged GROUP BY year, month
),
silver AS (
    SELECT g.* FROM merged g JOIN owners o
      ON g.year IS NOT DISTINCT FROM o.year AND g.month IS NOT DISTINCT FROM o.month AND g.ordinal = o.ordinal
),
reloaded AS (
    SELECT region, state, city, station_name, station_id, street, street_number, address_extra, district, postal_code, product, collected_on, sale_price, purchase_price, unit, brand, CAST(year(collected_on) AS INTEGER) AS year, CAST(month(collected_on) AS INTEGER) AS month
    FROM typed WHERE source_file = 'sh_2020_02.csv'
),
touched AS (SELECT DISTINCT year, month FROM reloaded),
states AS (
    SELECT FALSE AS new, region, state, city, station_name, station_id, street, street_number, address_extra, district, postal_code, product, collected_on, sale_price, purchase_price, unit, brand FROM silver
    UNION ALL
    SELECT TRUE AS new, region, state, city, station_name, station_id, street, street_number, address_extra, district, postal_code, product, collected_on, sale_price, purchase_price, unit, brand FROM (
        SELECT region, state, city, station_name, station_id, street, street_number, address_extra, district, postal_code, product, collected_on, sale_price, purchase_price, unit, brand, year, month FROM silver s
        WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE s.year IS NOT DISTINCT FROM t.year AND s.month IS NOT DISTINCT FROM t.month)
        UNION ALL
        SELECT * FROM reloaded
    )
),
stations AS (
    SELECT * FROM states
    QUALIFY row_number() OVER (PARTITION BY new, station_id ORDER BY collected_on DESC NULLS LAST, region ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST, station_name ASC NULLS LAST, street ASC NULLS LAST, street_number ASC NULLS LAST, address_extra ASC NULLS LAST, district ASC NULLS LAST, postal_code ASC NULLS LAST, brand ASC NULLS LAST) = 1
),
brands AS (SELECT unnest(['BRANCA', 'IPIRANGA', 'RAIZEN', 'VIBRA ENERGIA', 'PETROBRAS DISTRIBUIDORA S.A.']) AS brand),
figures AS (
    SELECT new, 'weekly_avg_price' AS panel, 'avg_price' AS measure, CAST(date_trunc('week', collected_on) AS DATE) AS time,
           product AS series, avg(sale_price) AS value
    FROM states WHERE product IN ('DIESEL', 'DIESEL S10', 'GASOLINA', 'GASOLINA ADITIVADA') GROUP BY ALL
    UNION ALL
    SELECT new, 'stations_by_brand_year', 'stations', CAST(date_trunc('year', collected_on) AS DATE), brand, count(DISTINCT station_id)
    FROM states WHERE brand IN (FROM brands) GROUP BY ALL
    UNION ALL
    SELECT new, 'stations_by_state', 'stations', NULL, state, count(station_id) FROM stations GROUP BY ALL
    UNION ALL
    SELECT new, 'stations_by_brand', 'stations', NULL, brand, count(DISTINCT station_id)
    FROM stations WHERE brand IN (FROM brands) GROUP BY ALL
    UNION ALL
    SELECT new, 'state_brand_matrix', lower(m.brand), NULL, state, count(DISTINCT CASE WHEN s.brand = m.brand THEN station_id END)
    FROM stations s CROSS JOIN (SELECT unnest(['RAIZEN', 'BRANCA', 'VIBRA']) AS brand) m GROUP BY ALL
),
both_values AS (
    SELECT panel, measure, time, series,
           CAST(max(CASE WHEN NOT new THEN value END) AS DOUBLE) AS value_before,
           CAST(max(CASE WHEN new THEN value END) AS DOUBLE) AS value_after
    FROM figures GROUP BY ALL
)
SELECT * FROM both_values
WHERE value_before IS DISTINCT FROM value_after AND NOT coalesce(abs(value_before - value_after) < 0.000001, FALSE)
