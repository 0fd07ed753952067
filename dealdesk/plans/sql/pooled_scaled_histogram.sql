-- uses: feature_values
WITH layout AS (
    SELECT if(min(z) = max(z), 0.5e0, 0) AS pad, min(z) - pad AS lo, ((max(z) + pad) - lo) / 60 AS width
    FROM feature_values WHERE in_linear_model HAVING count(*) > 0
), counted AS (
    SELECT len(list_filter(range(1, 60), lambda i: lo + i * width <= z)) AS bin_no, count(*) AS n
    FROM feature_values, layout WHERE in_linear_model GROUP BY ALL
)
SELECT bin_no::INT AS bin_no, lo + bin_no * width AS bin_lo, lo + (bin_no + 1) * width AS bin_hi,
       coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(60)) AS bin_no FROM layout) LEFT JOIN counted USING (bin_no)
