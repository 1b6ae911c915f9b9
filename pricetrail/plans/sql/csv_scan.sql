SELECT regexp_replace(source_file, '\.csv$', '') AS batch,
       region, state, city, station_name, station_id, street, street_number, address_extra, district, postal_code, product, collected_on, sale_price, purchase_price, unit, brand
FROM price_observations
