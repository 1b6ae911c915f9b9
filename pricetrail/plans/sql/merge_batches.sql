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
)
SELECT region, state, city, station_name, station_id, street, street_number, address_extra, district, postal_code, product, collected_on, sale_price, purchase_price, unit, brand, year, month FROM silver
