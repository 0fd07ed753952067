-- uses: priced_deals
WITH vocabulary AS (
    SELECT productline AS line, row_number() OVER (ORDER BY count(*) DESC, productline)::INT AS line_index
    FROM priced_deals GROUP BY productline
), scales AS (
    SELECT slot, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS sd
    FROM (SELECT unnest(range(6)) AS slot,
                 unnest([quantityordered, msrp, priceeach, month_id, year_id, discount_pct_clipped]) AS x
          FROM priced_deals)
    GROUP BY slot
), scaled AS (
    SELECT context_id, list(if(isfinite(x), (x - mean) / sd, NULL) ORDER BY slot) AS z
    FROM (SELECT context_id, unnest(range(6)) AS slot,
                 unnest([quantityordered, msrp, priceeach, month_id, year_id, asked_discount]) AS x
          FROM deal_contexts)
    LEFT JOIN scales USING (slot)
    GROUP BY context_id
)
SELECT context_id, coalesce(line_index, 0) AS line_index, z[1] AS z_quantityordered, z[2] AS z_msrp,
       z[3] AS z_priceeach, z[4] AS z_month_id, z[5] AS z_year_id, z[6] AS z_discount
FROM deal_contexts JOIN scaled USING (context_id)
LEFT JOIN vocabulary ON line = regexp_replace(productline, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
