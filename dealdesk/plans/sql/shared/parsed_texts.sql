-- Every amount or date text of the raw lines, trimmed and read in each of the three ways.
WITH texts AS (
    SELECT DISTINCT unnest([quantityordered, priceeach, msrp, salesamount, orderdate]) AS text FROM raw_order_lines
)
SELECT text, regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare,
       CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS as_number,
       CASE WHEN as_number = floor(as_number) THEN try_cast(as_number AS INT) END AS as_int,
       CASE WHEN regexp_full_match(bare, '(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d)( ([01]?\d|2[0-3])(:[0-5]\d){1,2})?')
             AND NOT regexp_matches(bare, '^0000|/0000')
            THEN try_strptime(bare, ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S',
                                     '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) END AS as_time
FROM texts
