-- uses: judged_scores
WITH counted AS (
    SELECT model_name, split_name, k, count(*) FILTER (actual_class = k) AS n_actual,
           count(*) FILTER (predicted_class = k) AS n_predicted,
           count(*) FILTER (actual_class = k AND predicted_class = k) AS hits,
           avg((actual_class = predicted_class)::INT) AS accuracy
    FROM judged_scores, range(3) classes(k) GROUP BY ALL
), per_class AS (
    SELECT *, if(hits = 0, 0, hits / n_predicted) AS p, if(hits = 0, 0, hits / n_actual) AS r,
           if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM counted WHERE n_actual + n_predicted > 0
)
SELECT model_name, split_name, k::VARCHAR AS report_line, p AS precision_score, r AS recall_score, f AS f1_score,
       n_actual AS support, accuracy
FROM per_class
UNION ALL
SELECT model_name, split_name, 'macro', avg(p), avg(r), avg(f), sum(n_actual)::BIGINT, max(accuracy)
FROM per_class GROUP BY ALL
UNION ALL
SELECT model_name, split_name, 'weighted', weighted_avg(p, n_actual), weighted_avg(r, n_actual),
       weighted_avg(f, n_actual), sum(n_actual)::BIGINT, max(accuracy)
FROM per_class GROUP BY ALL
