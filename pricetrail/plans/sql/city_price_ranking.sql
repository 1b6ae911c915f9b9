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
    SELECT CAST(year(collected_on) AS INTEGER) AS year, CAST(month(collected_on) AS INTEGER) AS month, state, product,
           upper(strip_accents(regexp_replace(trim(regexp_replace(city, '\s+', ' ', 'g')), '\s+', ' ', 'g'))) AS city,
           count(*) AS observations, (CAST(sum(CAST(sale_price AS DECIMAL(18,6))) AS DOUBLE) / NULLIF(count(sale_price), 0)) AS avg_price
    FROM typed
    WHERE collected_on IS NOT NULL AND sale_price IS NOT NULL AND city IS NOT NULL
      AND state IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO') AND product IN ('DIESEL', 'DIESEL S10', 'ETANOL', 'GASOLINA', 'GASOLINA ADITIVADA', 'GNV')
    GROUP BY ALL
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY year, month, state, product ORDER BY avg_price DESC) AS INTEGER) AS price_rank
FROM agg
