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
stations AS (
    SELECT region, state, city, station_name, station_id, street, street_number, address_extra,
           district, postal_code, brand
    FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY collected_on DESC NULLS LAST, region ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST, station_name ASC NULLS LAST, street ASC NULLS LAST, street_number ASC NULLS LAST, address_extra ASC NULLS LAST, district ASC NULLS LAST, postal_code ASC NULLS LAST, brand ASC NULLS LAST) AS rank_
          FROM typed)
    WHERE rank_ = 1
),
by_brand AS (
    SELECT brand, count(DISTINCT station_id) AS stations FROM stations WHERE brand IN ('BRANCA', 'IPIRANGA', 'RAIZEN', 'VIBRA ENERGIA', 'PETROBRAS DISTRIBUIDORA S.A.') GROUP BY brand
)
SELECT brand, stations,
       CASE WHEN sum(stations) OVER () = 0 THEN NULL ELSE 100.0 * stations / sum(stations) OVER () END AS share_pct
FROM by_brand
