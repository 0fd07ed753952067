-- uses: judged_scores
SELECT model_name, split_name, k::INT AS class_id, count(*) FILTER (predicted_class = k) AS n_predicted,
       count(*) FILTER (actual_class = k) AS n_actual
FROM judged_scores, range(3) classes(k) GROUP BY ALL
