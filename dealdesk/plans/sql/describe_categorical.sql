WITH counted AS (
    SELECT column_name, text, count(*) AS n
    FROM (UNPIVOT deals ON status, productline, productcode, customername, country INTO NAME column_name VALUE text)
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(text) AS n_unique,
       first(text ORDER BY n DESC, text) AS top_value, coalesce(max(n), 0) AS top_count
FROM (SELECT unnest(['status', 'productline', 'productcode', 'customername', 'country']) AS column_name)
LEFT JOIN counted USING (column_name)
GROUP BY column_name
