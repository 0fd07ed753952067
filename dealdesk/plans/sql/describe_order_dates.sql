SELECT count(orderdate) AS n_values, count(*) - count(orderdate) AS n_missing, min(orderdate) AS first_date,
       date_trunc('second', quantile_cont(orderdate, 0.25) + INTERVAL 500 MILLISECOND) AS q25,
       date_trunc('second', quantile_cont(orderdate, 0.5) + INTERVAL 500 MILLISECOND) AS q50,
       date_trunc('second', quantile_cont(orderdate, 0.75) + INTERVAL 500 MILLISECOND) AS q75,
       max(orderdate) AS last_date, date_trunc('second', avg(orderdate) + INTERVAL 500 MILLISECOND) AS mean_date
FROM deals
