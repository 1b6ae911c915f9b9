WITH tagged AS (
    SELECT *, list_sort(list_distinct(list_filter([
        CASE WHEN region IS NULL THEN 'missing:region' END,
        CASE WHEN state IS NULL THEN 'missing:state' END,
        CASE WHEN city IS NULL THEN 'missing:city' END,
        CASE WHEN station_name IS NULL THEN 'missing:station_name' END,
        CASE WHEN station_id IS NULL THEN 'missing:station_id' END,
        CASE WHEN postal_code IS NULL THEN 'missing:postal_code' END,
        CASE WHEN product IS NULL THEN 'missing:product' END,
        CASE WHEN collected_on IS NULL THEN 'missing:collected_on' END,
        CASE WHEN sale_price IS NULL THEN 'missing:sale_price' END,
        CASE WHEN brand IS NULL THEN 'missing:brand' END,
        CASE WHEN product NOT IN ('DIESEL', 'DIESEL S10', 'ETANOL', 'GASOLINA', 'GASOLINA ADITIVADA', 'GNV') THEN 'not_in_set:product' END,
        CASE WHEN region NOT IN ('CO', 'N', 'NE', 'S', 'SE') THEN 'not_in_set:region' END,
        CASE WHEN state NOT IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO') THEN 'not_in_set:state' END,
        CASE WHEN collected_on IS NOT NULL AND NOT coalesce(regexp_full_match(collected_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(collected_on, '%d/%m/%Y') IS NOT NULL, false) THEN 'unparseable:collected_on' END,
        CASE WHEN sale_price IS NOT NULL AND NOT coalesce(regexp_full_match(replace(sale_price, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND TRY_CAST(replace(sale_price, ',', '.') AS DOUBLE) IS NOT NULL, false) THEN 'unparseable:sale_price' END,
        CASE WHEN purchase_price IS NOT NULL AND NOT coalesce(regexp_full_match(replace(purchase_price, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND TRY_CAST(replace(purchase_price, ',', '.') AS DOUBLE) IS NOT NULL, false) THEN 'unparseable:purchase_price' END
    ], lambda x: x IS NOT NULL))) AS reasons
    FROM price_observations
)
SELECT * FROM tagged WHERE len(reasons) > 0
