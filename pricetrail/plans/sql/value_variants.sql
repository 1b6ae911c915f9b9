WITH spellings AS (
    SELECT column_name AS "column", value, count(*) AS n
    FROM (UNPIVOT (SELECT state, product, brand, city FROM price_observations)
          ON state, product, brand, city INTO NAME column_name VALUE value)
    GROUP BY ALL
),
keyed AS (
    SELECT *, upper(strip_accents(regexp_replace(trim(regexp_replace(value, '\s+', ' ', 'g')), '\s+', ' ', 'g'))) AS normalized
    FROM spellings
)
SELECT "column", normalized, count(*) AS variants, sum(n) AS rows, list_sort(list(value)) AS spellings
FROM keyed GROUP BY ALL HAVING count(*) >= 2
