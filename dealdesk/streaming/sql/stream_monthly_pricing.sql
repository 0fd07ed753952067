-- uses: priced_deals
SELECT year_id, month_id, productline, count(*) AS n_deals, avg(is_closed) AS closed_rate,
       sum(discount_outlier_flag)::BIGINT AS n_outliers, avg(discount_pct_clipped) AS mean_discount,
       sum(deal_size) AS total_deal_size
FROM priced_deals GROUP BY ALL
