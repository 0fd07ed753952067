-- The raw lines with their tidied place.
WITH trimmed AS (
    SELECT * REPLACE (regexp_replace(city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS city,
                      regexp_replace(state, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS state,
                      regexp_replace(country, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS country)
    FROM raw_order_lines
), tidied AS (
    SELECT * REPLACE (if(city IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL'), NULL, city) AS city,
                      if(state IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL'), NULL, state) AS state,
                      if(country IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL'), NULL, country) AS country)
    FROM trimmed
)
SELECT tidied.* REPLACE (coalesce(corrected, city) AS city) FROM tidied LEFT JOIN city_fixes ON city = misspelt
