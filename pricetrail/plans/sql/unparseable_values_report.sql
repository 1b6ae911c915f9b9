WITH bad AS (
    SELECT source_file, 'collected_on' AS "column", collected_on AS text
    FROM price_observations
    WHERE collected_on IS NOT NULL
      AND NOT coalesce(regexp_full_match(collected_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                       AND try_strptime(collected_on, '%d/%m/%Y') IS NOT NULL, false)
    UNION ALL
    SELECT source_file, 'sale_price', sale_price
    FROM price_observations
    WHERE sale_price IS NOT NULL
      AND NOT coalesce(regexp_full_match(replace(sale_price, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                       AND TRY_CAST(replace(sale_price, ',', '.') AS DOUBLE) IS NOT NULL, false)
    UNION ALL
    SELECT source_file, 'purchase_price', purchase_price
    FROM price_observations
    WHERE purchase_price IS NOT NULL
      AND NOT coalesce(regexp_full_match(replace(purchase_price, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                       AND TRY_CAST(replace(purchase_price, ',', '.') AS DOUBLE) IS NOT NULL, false)
)
SELECT source_file, "column", count(*) AS bad_rows, count(DISTINCT text) AS bad_values
FROM bad GROUP BY ALL
