-- uses: typical_deal_per_line, close_weights
WITH requests AS (
    SELECT * REPLACE (regexp_replace(productline, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS productline,
                      if(isfinite(quantityordered), quantityordered, NULL) AS quantityordered,
                      if(isfinite(msrp), msrp, NULL) AS msrp, if(isfinite(priceeach), priceeach, NULL) AS priceeach)
    FROM deal_contexts
), completed AS (
    SELECT context_id, r.productline, coalesce(r.quantityordered, t.quantityordered) AS quantityordered,
           coalesce(r.msrp, t.msrp) AS msrp, coalesce(r.priceeach, t.priceeach) AS priceeach,
           coalesce(r.month_id, t.month_id) AS month_id, coalesce(r.year_id, t.year_id) AS year_id,
           (5 - list_count([r.quantityordered, r.msrp, r.priceeach, r.month_id, r.year_id]))::INT AS n_filled,
           coalesce(discount_min, 0) AS lo, coalesce(discount_max, 40) AS hi, coalesce(discount_step, 1) AS step
    FROM requests r LEFT JOIN typical_deal_per_line t ON t.productline = r.productline AND t.center = 'mean'
), points AS (
    SELECT *, lo + unnest(range(floor((hi - lo) / step)::INT + 2)) * step AS best_discount
    FROM completed
    WHERE productline <> '' AND month_id IS NOT NULL AND year_id IS NOT NULL AND isfinite(quantityordered)
      AND isfinite(msrp) AND isfinite(priceeach) AND -100 <= lo AND lo <= hi AND hi <= 100
      AND isfinite(step) AND step >= 0.1e0
), curves AS (
    SELECT points.* EXCLUDE (lo, hi, step),
           1 / (1 + exp(-list_sum([0, w['intercept'], w['productline_' || productline],
                                   w['quantityordered'] * quantityordered, w['msrp'] * msrp, w['priceeach'] * priceeach,
                                   w['month_id'] * month_id, w['year_id'] * year_id,
                                   w['discount_pct_clipped'] * best_discount]))) AS p_close,
           priceeach * quantityordered * (1 - best_discount / 100) * p_close AS expected_revenue
    FROM points, close_weights
    WHERE best_discount <= hi
)
SELECT * FROM curves
QUALIFY row_number() OVER (PARTITION BY context_id ORDER BY expected_revenue DESC, best_discount) = 1
