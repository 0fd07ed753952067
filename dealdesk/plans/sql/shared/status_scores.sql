-- uses: scorable_deals, baseline_deal, status_weights
-- Class scores of every scorable deal, and of the baseline deal under a null id, with the weights of the
-- two features that what-if questions move.
WITH inputs AS (
    SELECT *, map {'intercept': 1e0, 'quantityordered': quantityordered, 'msrp': msrp, 'priceeach': priceeach,
                   'discount_pct_clipped': discount_pct_clipped, 'log_deal_size': log_deal_size,
                   'price_to_msrp_ratio': price_to_msrp_ratio, 'month_sin': month_sin, 'month_cos': month_cos,
                   ('productline_' || productline): 1, ('year_id_' || year_id): 1, ('qtr_id_' || qtr_id): 1} AS x
    FROM (FROM scorable_deals UNION ALL BY NAME FROM baseline_deal)
)
SELECT inputs.*,
       [list_sum([coalesce(w[e.key], 0) * e.value FOR e IN map_entries(x)]) FOR w IN class_weights] AS scores,
       [coalesce(w['discount_pct_clipped'], 0) FOR w IN class_weights] AS per_discount,
       [coalesce(w['log_deal_size'], 0) FOR w IN class_weights] AS per_log_size
FROM inputs, status_weights
