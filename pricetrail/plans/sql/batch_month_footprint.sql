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
)
SELECT source_file, CAST(year(collected_on) AS INTEGER) AS year, CAST(month(collected_on) AS INTEGER) AS month,
       count(*) AS rows,
       CASE WHEN collected_on IS NULL THEN NULL
            ELSE year(collected_on) * 12 + month(collected_on) - 1 BETWEEN CAST(regexp_extract(source_file, '([0-9]{4})_(0[12])', 1) AS INTEGER) * 12
             + (CAST(regexp_extract(source_file, '([0-9]{4})_(0[12])', 2) AS INTEGER) - 1) * 6 AND CAST(regexp_extract(source_file, '([0-9]{4})_(0[12])', 1) AS INTEGER) * 12
             + (CAST(regexp_extract(source_file, '([0-9]{4})_(0[12])', 2) AS INTEGER) - 1) * 6 + 5 END AS in_period
FROM typed GROUP BY source_file, year(collected_on), month(collected_on), collected_on IS NULL
