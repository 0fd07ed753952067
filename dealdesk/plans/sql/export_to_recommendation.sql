-- uses: clean_order_lines, close_weights
WITH typical AS (
    SELECT productline, count(*) AS n_lines, trunc(median(quantityordered))::INT AS quantityordered,
           median(msrp) AS msrp, median(priceeach) AS priceeach, mode(month_id ORDER BY month_id) AS month_id,
           mode(year_id ORDER BY year_id) AS year_id
    FROM clean_order_lines l
    WHERE productline IS NOT NULL AND l.quantityordered IS NOT NULL AND l.year_id IS NOT NULL
      AND l.month_id IS NOT NULL AND qtr_id IS NOT NULL AND l.msrp > 0 AND l.priceeach > 0
    GROUP BY productline
), curves AS (
    SELECT typical.*, discount::DOUBLE AS best_discount,
           1 / (1 + exp(-list_sum([0, w['intercept'], w['productline_' || productline],
                                   w['quantityordered'] * quantityordered, w['msrp'] * msrp, w['priceeach'] * priceeach,
                                   w['month_id'] * month_id, w['year_id'] * year_id,
                                   w['discount_pct_clipped'] * discount]))) AS p_close,
           priceeach * quantityordered * (1 - discount / 100) * p_close AS expected_revenue
    FROM typical, close_weights, range(41) grid(discount)
)
SELECT * FROM curves
QUALIFY row_number() OVER (PARTITION BY productline ORDER BY expected_revenue DESC, best_discount) = 1
