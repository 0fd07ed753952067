-- uses: priced_deals
SELECT productline, count(*) AS n_deals, avg(is_closed) AS closed_rate,
       count(*) FILTER (discount_outlier_flag = 1) AS n_outliers,
       min(price_to_msrp_ratio) AS min_ratio, max(price_to_msrp_ratio) AS max_ratio
FROM priced_deals GROUP BY ROLLUP (productline)
