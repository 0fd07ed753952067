-- uses: parsed_texts
WITH cells AS (
    SELECT unnest(['quantityordered', 'priceeach', 'msrp', 'salesamount', 'orderdate']) AS column_name,
           unnest([quantityordered, priceeach, msrp, salesamount, orderdate]) AS text
    FROM raw_order_lines
), counted AS (
    SELECT column_name, bare, count(*) AS n,
           CASE WHEN bare IS NULL OR bare IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL') THEN 'missing'
                WHEN CASE column_name WHEN 'quantityordered' THEN as_int IS NULL WHEN 'orderdate' THEN as_time IS NULL
                                      ELSE as_number IS NULL END THEN 'bad'
                ELSE 'parsed' END AS kind
    FROM cells LEFT JOIN parsed_texts USING (text) GROUP BY ALL
)
SELECT column_name, sum(if(kind = 'missing', n, 0))::BIGINT AS n_missing,
       sum(if(kind = 'parsed', n, 0))::BIGINT AS n_parsed, sum(if(kind = 'bad', n, 0))::BIGINT AS n_bad,
       first(bare ORDER BY n DESC, bare) FILTER (kind = 'bad') AS top_bad, max(if(kind = 'bad', n, 0)) AS top_bad_count
FROM (SELECT unnest(['quantityordered', 'priceeach', 'msrp', 'salesamount', 'orderdate']) AS column_name)
LEFT JOIN counted USING (column_name)
GROUP BY column_name
