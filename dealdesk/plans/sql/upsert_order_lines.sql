SELECT ordernumber, orderlinenumber, status, quantityordered, priceeach, msrp, productcode, exported_at,
       min(exported_at) OVER line AS first_exported_at
FROM raw_order_lines
WHERE ordernumber IS NOT NULL AND orderlinenumber IS NOT NULL
WINDOW line AS (PARTITION BY ordernumber, orderlinenumber)
QUALIFY row_number() OVER (line ORDER BY exported_at DESC, status DESC NULLS LAST, quantityordered DESC NULLS LAST,
                           priceeach DESC NULLS LAST, msrp DESC NULLS LAST, productcode DESC NULLS LAST) = 1
