-- uses: labelled_deals
SELECT mode(productline ORDER BY productline) AS productline, mode(year_id ORDER BY year_id) AS year_id,
       mode(qtr_id ORDER BY qtr_id) AS qtr_id, median(quantityordered) AS quantityordered, median(msrp) AS msrp,
       median(priceeach) AS priceeach, median(discount_pct_clipped) AS discount_pct_clipped,
       median(log_deal_size) AS log_deal_size, median(price_to_msrp_ratio) AS price_to_msrp_ratio,
       round(median(month_sin), 12) AS month_sin, round(median(month_cos), 12) AS month_cos
FROM labelled_deals HAVING count(*) > 0
