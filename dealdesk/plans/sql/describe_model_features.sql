-- uses: feature_values
WITH summaries AS (
    SELECT feature, scale_name, count(*) AS n_values, if(scale_name = 'raw', avg(v), 0) AS mean_value,
           stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS q25,
           quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value
    FROM (SELECT feature, unnest(['raw', 'scaled']) AS scale_name, unnest([x, z]) AS v
          FROM feature_values WHERE in_linear_model)
    GROUP BY feature, scale_name
)
SELECT feature, scale_name, n_values, if(abs(COLUMNS('_value$|^q')) < 1e-9, 0, COLUMNS('_value$|^q')) FROM summaries
