-- uses: typical_deal_per_line, close_weights
WITH curves AS (
    SELECT productline, center, discount_min, discount_max, priceeach * quantityordered AS list_revenue,
           discount::DOUBLE AS best_discount,
           1 / (1 + exp(-list_sum([0, w['intercept'], w['productline_' || productline],
                                   w['quantityordered'] * quantityordered, w['msrp'] * msrp, w['priceeach'] * priceeach,
                                   w['month_id'] * month_id, w['year_id'] * year_id,
                                   w['discount_pct_clipped'] * discount]))) AS p_close,
           list_revenue * (1 - discount / 100) * p_close AS expected_revenue
    FROM typical_deal_per_line, close_weights, (VALUES (0e0, 40e0), (-30e0, 15e0)) grids(discount_min, discount_max),
         range(-30, 41) points(discount)
    WHERE discount BETWEEN discount_min AND discount_max
)
SELECT * FROM curves
QUALIFY row_number() OVER (PARTITION BY productline, center, discount_min
                           ORDER BY expected_revenue DESC, best_discount) = 1
