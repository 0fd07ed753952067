-- uses: standard_phones
WITH judged AS (
    SELECT regexp_replace(l.country, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare, digits, code, phone_e164
    FROM raw_order_lines l
    JOIN standard_phones p ON (p.phone, p.country, p.city) IS NOT DISTINCT FROM (l.phone, l.country, l.city)
)
SELECT if(bare IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL'), NULL, bare) AS country, count(*) AS n_lines,
       count(*) FILTER (digits = '') AS n_no_digits,
       count(*) FILTER (digits <> '' AND code IS NULL) AS n_no_code,
       count(*) FILTER (digits <> '' AND code IS NOT NULL AND phone_e164 IS NULL) AS n_bad_length,
       count(phone_e164) AS n_valid, count(DISTINCT phone_e164) AS n_numbers
FROM judged GROUP BY ALL
