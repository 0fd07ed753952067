SELECT ordernumber, orderlinenumber, productcode, status, n_copies, n_exports, first_exported_at, last_exported_at
FROM (
    SELECT * EXCLUDE (exported_at), count(*) AS n_copies, count(DISTINCT exported_at) AS n_exports,
           min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
    FROM raw_order_lines GROUP BY ALL
)
WHERE n_copies > 1
