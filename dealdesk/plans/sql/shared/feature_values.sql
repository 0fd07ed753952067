-- uses: labelled_deals
-- One row per labelled deal and numeric feature, with the value x and the standardised value z.
WITH cells AS (
    UNPIVOT (SELECT deal_id, quantityordered::DOUBLE AS quantityordered, msrp, priceeach, discount_pct_clipped,
                    log_deal_size, price_to_msrp_ratio, month_sin, month_cos, month_id::DOUBLE AS month_id,
                    year_id::DOUBLE AS year_id, qtr_id::DOUBLE AS qtr_id
             FROM labelled_deals)
    ON COLUMNS(* EXCLUDE deal_id) INTO NAME feature VALUE x
), scales AS (
    SELECT feature, if(min(x) = max(x), min(x), avg(x)) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS sd
    FROM cells GROUP BY feature
)
SELECT *, (x - mean) / sd AS z,
       feature NOT IN ('month_id', 'year_id', 'qtr_id') AS in_linear_model,
       feature NOT IN ('month_sin', 'month_cos') AS in_network
FROM cells JOIN scales USING (feature)
