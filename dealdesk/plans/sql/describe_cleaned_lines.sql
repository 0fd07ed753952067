-- uses: clean_order_lines
-- The blank row keeps every column in the result even when there are no lines.
WITH lines AS (FROM clean_order_lines UNION ALL BY NAME SELECT NULL AS status),
numbers AS (
    FROM (SELECT COLUMNS(['ordernumber', 'orderlinenumber', 'quantityordered', 'priceeach', 'msrp', 'salesamount',
                          'qtr_id', 'month_id', 'year_id', 'latitude', 'longitude'])::DOUBLE FROM lines)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
), texts AS (
    SELECT column_name, text, count(text) AS n
    FROM (SELECT status, productline, productcode, customername, phone, city, state, country, territory FROM lines)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM numbers GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, sum(n)::BIGINT AS n_values, count(text) AS n_unique,
       first(text ORDER BY n DESC, text) AS top_value, max(n) AS top_count
FROM texts GROUP BY column_name
