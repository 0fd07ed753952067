-- uses: feature_values
WITH layouts AS (
    SELECT feature, mean, sd, count(*) AS total, if(min(x) = max(x), 0.5e0, 0) AS pad, min(x) - pad AS lo,
           ((max(x) + pad) - lo) / 30 AS width
    FROM feature_values WHERE in_network GROUP BY feature, mean, sd
), counted AS (
    SELECT feature, len(list_filter(range(1, 30), lambda i: lo + i * width <= x)) AS bin_no, count(*) AS n
    FROM feature_values JOIN layouts USING (feature) GROUP BY ALL
)
SELECT feature, bin_no::INT AS bin_no, lo + bin_no * width AS bin_lo, lo + (bin_no + 1) * width AS bin_hi,
       coalesce(n, 0) AS n_deals, n_deals / (total * width) AS density, (bin_lo - mean) / sd AS z_lo,
       density * sd AS z_density
FROM (SELECT *, unnest(range(30)) AS bin_no FROM layouts) LEFT JOIN counted USING (feature, bin_no)
