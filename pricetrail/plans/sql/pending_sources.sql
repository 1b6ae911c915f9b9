SELECT ordinal, period, path, name, lower(regexp_extract(path, '\.([^.]*)$', 1)) AS format
FROM survey_manifest
WHERE name NOT IN (SELECT name FROM landed_files)
