-- uses: scorable_deals, close_weights
WITH curves AS (
    SELECT deal_id, productline, year_id, discount,
           1 / (1 + exp(-list_sum([0, w['intercept'], w['productline_' || productline],
                                   w['quantityordered'] * quantityordered, w['msrp'] * msrp, w['priceeach'] * priceeach,
                                   w['month_id'] * month_id, w['year_id'] * year_id,
                                   w['discount_pct_clipped'] * discount]))) AS p_close,
           deal_size * (1 - discount / 100) * p_close AS revenue
    FROM scorable_deals, close_weights, range(41) grid(discount)
), per_deal AS (
    SELECT deal_id, productline, year_id, arg_max(discount, (revenue, -discount)) AS best_discount,
           max(revenue) FILTER (discount = 0) AS at_zero, max(revenue) AS at_best
    FROM curves GROUP BY ALL
)
SELECT productline, year_id, count(*) AS n_deals, avg(best_discount) AS mean_best_discount,
       sum(at_zero) AS revenue_at_zero, sum(at_best) AS revenue_at_best,
       revenue_at_best / nullif(revenue_at_zero, 0) AS uplift_ratio
FROM per_deal GROUP BY productline, year_id
