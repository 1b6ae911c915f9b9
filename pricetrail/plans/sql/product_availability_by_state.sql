WITH rows_ AS (
    SELECT state, product, station_id FROM price_observations
    WHERE station_id IS NOT NULL AND state IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO') AND product IN ('DIESEL', 'DIESEL S10', 'ETANOL', 'GASOLINA', 'GASOLINA ADITIVADA', 'GNV')
),
totals AS (SELECT state, count(DISTINCT station_id) AS stations_total FROM rows_ GROUP BY state)
SELECT r.state, r.product, count(DISTINCT r.station_id) AS stations, any_value(t.stations_total) AS stations_total,
       100.0 * count(DISTINCT r.station_id) / any_value(t.stations_total) AS share_pct
FROM rows_ r JOIN totals t USING (state)
GROUP BY r.state, r.product
