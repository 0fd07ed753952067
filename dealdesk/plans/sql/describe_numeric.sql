WITH cells AS (
    UNPIVOT (SELECT COLUMNS(['quantityordered', 'priceeach', 'msrp', 'qtr_id', 'month_id', 'year_id'])::DOUBLE
             FROM deals)
    ON COLUMNS(*) INTO NAME feature VALUE x
)
SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM (SELECT unnest(['quantityordered', 'priceeach', 'msrp', 'qtr_id', 'month_id', 'year_id']) AS column_name)
LEFT JOIN cells ON feature = column_name AND isfinite(x)
GROUP BY column_name
