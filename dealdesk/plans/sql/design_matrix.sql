-- uses: labelled_deals, feature_values, indicator_values
WITH scaled AS (SELECT deal_id, map(list(feature), list(z)) AS z FROM feature_values GROUP BY deal_id),
     own AS (SELECT deal_id, list(feature) AS ones FROM indicator_values GROUP BY deal_id),
     layout AS (SELECT list(feature ORDER BY block, feature) AS slots
                FROM (SELECT DISTINCT block, feature FROM indicator_values))
SELECT deal_id, status_class, z['quantityordered'] AS z_quantityordered, z['msrp'] AS z_msrp,
       z['priceeach'] AS z_priceeach, z['discount_pct_clipped'] AS z_discount_pct_clipped,
       z['log_deal_size'] AS z_log_deal_size, z['price_to_msrp_ratio'] AS z_price_to_msrp_ratio,
       z['month_sin'] AS z_month_sin, z['month_cos'] AS z_month_cos,
       [list_contains(ones, slot)::INT FOR slot IN slots] AS indicators
FROM labelled_deals JOIN scaled USING (deal_id) JOIN own USING (deal_id), layout
