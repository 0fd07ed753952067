-- uses: scorable_deals
SELECT feature, unnest([1, 33, 66, 99]) AS pct, unnest(quantile_cont(x, [0.01, 0.33, 0.66, 0.99])) AS quantile_value
FROM (UNPIVOT (SELECT quantityordered::DOUBLE AS quantityordered, deal_size, log_deal_size, discount_pct_clipped
               FROM scorable_deals) ON COLUMNS(*) INTO NAME feature VALUE x)
GROUP BY feature
