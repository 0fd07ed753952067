-- uses: placed_lines
-- The standard form of every phone, country and city that occur together, before or after tidying.
WITH contacts AS (
    SELECT phone, country, city FROM raw_order_lines UNION SELECT phone, country, city FROM placed_lines
), parts AS (
    SELECT *, coalesce(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS digits,
           starts_with(regexp_replace(phone, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '+') AS has_plus,
           regexp_replace(country, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare_country,
           regexp_replace(city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare_city
    FROM contacts
), coded AS (
    SELECT parts.*, trunk_rule, area_code,
           if(has_plus, (SELECT max(calling_code) FROM phone_countries WHERE starts_with(digits, calling_code)),
              own.calling_code) AS code
    FROM parts
    LEFT JOIN phone_countries own ON own.country = bare_country
    LEFT JOIN area_codes ON area_codes.country = bare_country AND area_codes.city = bare_city
), numbered AS (
    SELECT *,
           if(trunk_rule = 'drop_zero' OR trunk_rule = 'france_10digit' AND length(digits) = 10,
              regexp_replace(digits, '^0', ''), digits) AS domestic,
           CASE WHEN has_plus THEN digits[length(code) + 1:]
                WHEN length(domestic) <= 8 AND NOT starts_with(domestic, area_code) THEN area_code || domestic
                ELSE domestic END AS number
    FROM coded
)
SELECT phone, country, city, digits, code,
       CASE WHEN code = '1' THEN '+1' || nullif(regexp_extract(number, '^1?([0-9]{10})$', 1), '')
            WHEN length(number) >= 8 THEN '+' || code || number END AS phone_e164
FROM numbered
