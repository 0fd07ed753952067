-- Every deal with trimmed text, its features and its labels.
WITH trimmed AS (
    SELECT * REPLACE (regexp_replace(productline, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS productline,
                      regexp_replace(status, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS status)
    FROM deals
)
SELECT *,
       (msrp - priceeach) / nullif(msrp, 0) * 100 AS discount_percentage,
       least(greatest(discount_percentage, -10), 50) AS discount_pct_clipped,
       (discount_percentage NOT BETWEEN -10 AND 50)::INT AS discount_outlier_flag,
       priceeach * quantityordered AS deal_size,
       CASE WHEN deal_size > -1 THEN ln(1 + deal_size) END AS log_deal_size,
       priceeach / nullif(msrp, 0) AS price_to_msrp_ratio,
       sin(2 * pi() * month_id / 12) AS month_sin,
       cos(2 * pi() * month_id / 12) AS month_cos,
       CASE WHEN replace(lower(status), '-', ' ') IN ('shipped', 'resolved') THEN 2
            WHEN replace(lower(status), '-', ' ') IN ('on hold', 'in progress') THEN 1
            WHEN replace(lower(status), '-', ' ') IN ('cancelled', 'disputed') THEN 0 END AS status_class,
       coalesce(status_class = 2, false)::INT AS is_closed
FROM trimmed
