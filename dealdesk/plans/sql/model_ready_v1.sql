-- uses: complete_deals
SELECT deal_id, orderdate, year_id, month_id, qtr_id, productline, quantityordered, msrp, priceeach,
       discount_percentage, discount_pct_clipped, discount_outlier_flag, status, is_closed, deal_size,
       CASE WHEN deal_size <= edges[1] THEN 'Small' WHEN deal_size <= edges[2] THEN 'Medium' ELSE 'Large' END
           AS deal_size_buckets
FROM complete_deals, (SELECT quantile_cont(deal_size, [0.33, 0.66]) AS edges FROM complete_deals)
