-- uses: trimmed_deals
-- Test scores by discount bin: once for all deals, and once for the sized ones, which have a quantity.
WITH joined AS (
    SELECT * FROM score_log JOIN trimmed_deals USING (deal_id), (VALUES (false), (true)) variants(sized)
    WHERE split_name = 'test' AND p_lost BETWEEN 0 AND 1 AND p_pending BETWEEN 0 AND 1 AND p_won BETWEEN 0 AND 1
      AND isfinite(msrp) AND isfinite(priceeach) AND msrp > 0 AND priceeach > 0 AND (NOT sized OR quantityordered >= 0)
), bounds AS (
    SELECT sized, model_name, min(discount_pct_clipped) AS least_seen, max(discount_pct_clipped) AS most_seen,
           CASE WHEN least_seen < most_seen THEN 0 WHEN least_seen = 0 THEN 1e-3 ELSE abs(least_seen) * 1e-3 END AS pad,
           least_seen - pad AS lo, ((most_seen + pad) - lo) / 20 AS width
    FROM joined GROUP BY sized, model_name
), binned AS (
    SELECT joined.*, len(list_filter(range(1, 20), lambda i: lo + i * width < discount_pct_clipped)) AS bin_no
    FROM joined JOIN bounds USING (sized, model_name)
)
SELECT sized, model_name, bin_no::INT AS bin_no,
       lo + bin_no * width - if(bin_no = 0, (most_seen - least_seen) * 1e-3, 0) AS bin_lo,
       lo + (bin_no + 1) * width AS bin_hi, count(deal_id) AS n_rows,
       avg(binned.p_lost) AS p_lost, avg(binned.p_pending) AS p_pending, avg(binned.p_won) AS p_won,
       avg((binned.p_won + 0.4e0 * binned.p_pending) * deal_size) AS expected_profit
FROM (SELECT *, unnest(range(20)) AS bin_no FROM bounds) LEFT JOIN binned USING (sized, model_name, bin_no)
GROUP BY ALL
