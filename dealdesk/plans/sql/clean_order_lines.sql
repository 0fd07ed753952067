-- uses: placed_lines, parsed_texts, standard_phones
WITH lines AS (
    SELECT * REPLACE (regexp_replace(status, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS status,
                      regexp_replace(productline, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS productline,
                      regexp_replace(productcode, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS productcode)
    FROM placed_lines
)
SELECT DISTINCT ordernumber, orderlinenumber, quantity.as_int AS quantityordered, price.as_number AS priceeach,
       list_price.as_number AS msrp, amount.as_number AS salesamount, day.as_time AS orderdate,
       if(status IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL'), NULL, status) AS status,
       qtr_id, month_id, year_id,
       if(productline IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL'), NULL, productline) AS productline,
       if(productcode IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL'), NULL, productcode) AS productcode,
       if(customername IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL'), NULL, customername) AS customername,
       phone_e164 AS phone, l.city, l.state, l.country,
       CASE WHEN territory NOT IN ('', 'N/A', 'NaN', 'nan', 'NULL') THEN territory
            WHEN l.country IN ('USA', 'Canada') THEN 'NA' END AS territory,
       if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude
FROM lines l
LEFT JOIN parsed_texts quantity ON quantity.text = l.quantityordered
LEFT JOIN parsed_texts price ON price.text = l.priceeach
LEFT JOIN parsed_texts list_price ON list_price.text = l.msrp
LEFT JOIN parsed_texts amount ON amount.text = l.salesamount
LEFT JOIN parsed_texts day ON day.text = l.orderdate
LEFT JOIN gazetteer g ON (g.city, g.state, g.country) IS NOT DISTINCT FROM (l.city, l.state, l.country)
JOIN standard_phones p ON (p.phone, p.country, p.city) IS NOT DISTINCT FROM (l.phone, l.country, l.city)
