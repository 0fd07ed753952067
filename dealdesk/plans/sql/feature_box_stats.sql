-- uses: feature_values
WITH quartiles AS (
    SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
    FROM feature_values WHERE in_network GROUP BY feature
), whiskers AS (
    SELECT feature, q1, q2, q3, least(min(x) FILTER (x >= q1 - 1.5e0 * (q3 - q1)), q1) AS low,
           greatest(max(x) FILTER (x <= q3 + 1.5e0 * (q3 - q1)), q3) AS high
    FROM feature_values JOIN quartiles USING (feature) GROUP BY feature, q1, q2, q3
), boxes AS (
    SELECT whiskers.*, mean, sd, count(*) FILTER (x < low OR x > high) AS n_outliers
    FROM feature_values JOIN whiskers USING (feature) GROUP BY ALL
)
SELECT feature, scale_name, (low - origin) / unit AS whisker_lo, (q1 - origin) / unit AS q25,
       (q2 - origin) / unit AS q50, (q3 - origin) / unit AS q75, (high - origin) / unit AS whisker_hi, n_outliers
FROM (SELECT *, unnest(['raw', 'scaled']) AS scale_name, unnest([0, mean]) AS origin, unnest([1, sd]) AS unit
      FROM boxes)
