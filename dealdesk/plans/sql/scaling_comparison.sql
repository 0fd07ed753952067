-- uses: feature_values
SELECT feature, avg(x) AS raw_mean, stddev_samp(x) AS raw_std, round(avg(z), 4) AS scaled_mean,
       stddev_samp(z) AS scaled_std, stddev_pop(z) AS scaled_std_pop,
       round(avg(abs(avg(z))) OVER (), 4) AS mean_abs_mean,
       round(avg(abs(stddev_pop(z) - 1)) OVER (), 4) AS mean_abs_std_gap
FROM (SELECT unnest(['quantityordered', 'msrp', 'priceeach', 'discount_pct_clipped', 'log_deal_size',
                     'price_to_msrp_ratio', 'month_sin', 'month_cos']) AS feature)
LEFT JOIN feature_values USING (feature)
GROUP BY feature
