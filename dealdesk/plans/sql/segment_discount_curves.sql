-- uses: complete_deals, close_weights
WITH typical AS (
    SELECT productline, trunc(median(quantityordered)) AS quantityordered, median(msrp) AS msrp,
           median(priceeach) AS priceeach, mode(month_id ORDER BY month_id) AS month_id,
           mode(year_id ORDER BY year_id) AS year_id
    FROM complete_deals GROUP BY productline
), curves AS (
    SELECT productline, discount::INT AS discount,
           1 / (1 + exp(-list_sum([0, w['intercept'], w['productline_' || productline],
                                   w['quantityordered'] * quantityordered, w['msrp'] * msrp, w['priceeach'] * priceeach,
                                   w['month_id'] * month_id, w['year_id'] * year_id,
                                   w['discount_pct_clipped'] * discount]))) AS p_close,
           p_close * priceeach * quantityordered AS expected_profit,
           expected_profit * (1 - discount / 100) AS expected_revenue
    FROM typical, close_weights, range(41) grid(discount)
)
SELECT *, row_number() OVER (PARTITION BY productline ORDER BY expected_revenue DESC, discount) = 1 AS is_best
FROM curves
