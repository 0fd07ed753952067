-- uses: status_scores, labelled_deals
-- The baseline deal's probabilities p on grids of 80 and of 200 points a side.
WITH ranges AS (
    SELECT quantile_cont(log_deal_size, [0.01, 0.99]) AS xs, quantile_cont(discount_pct_clipped, [0.01, 0.99]) AS ys
    FROM labelled_deals
), scored AS (
    SELECT points, x_no::INT AS x_no, y_no::INT AS y_no,
           xs[1] + (xs[2] - xs[1]) * x_no / (points - 1) AS x_value,
           ys[1] + (ys[2] - ys[1]) * y_no / (points - 1) AS y_value,
           [scores[k] + per_log_size[k] * (x_value - log_deal_size) + per_discount[k] * (y_value - discount_pct_clipped)
            FOR k IN [1, 2, 3]] AS s
    FROM status_scores, ranges, (VALUES (80), (200)) sizes(points), range(200) x_axis(x_no), range(200) y_axis(y_no)
    WHERE deal_id IS NULL AND x_no < points AND y_no < points
)
SELECT points, x_no, y_no, x_value AS log_deal_size, y_value AS discount_pct_clipped,
       [1 / list_sum([exp(other - own) FOR other IN s]) FOR own IN s] AS p
FROM scored
