-- uses: close_weights
WITH contexts AS (
    SELECT * REPLACE (regexp_replace(productline, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS productline),
           coalesce(discount_min, 0) AS lo, coalesce(discount_max, 40) AS hi, coalesce(discount_step, 1) AS step
    FROM deal_contexts
), points AS (
    SELECT *, unnest(range(floor((hi - lo) / step)::INT + 2))::INT AS grid_no
    FROM contexts
    WHERE productline <> '' AND month_id IS NOT NULL AND year_id IS NOT NULL AND isfinite(quantityordered)
      AND isfinite(msrp) AND isfinite(priceeach) AND -100 <= lo AND lo <= hi AND hi <= 100
      AND isfinite(step) AND step >= 0.1e0
), curves AS (
    SELECT context_id, grid_no, lo + grid_no * step AS discount,
           1 / (1 + exp(-list_sum([0, w['intercept'], w['productline_' || productline],
                                   w['quantityordered'] * quantityordered, w['msrp'] * msrp, w['priceeach'] * priceeach,
                                   w['month_id'] * month_id, w['year_id'] * year_id,
                                   w['discount_pct_clipped'] * discount]))) AS p_close,
           priceeach * quantityordered * (1 - discount / 100) * p_close AS expected_revenue
    FROM points, close_weights
    WHERE discount <= hi
)
SELECT *, p_close * max(expected_revenue) OVER (PARTITION BY context_id) AS scaled_p_close FROM curves
