-- uses: judged_scores
SELECT model_name, split_name, count(*) AS n_rows, avg((predicted_class = actual_class)::INT) AS accuracy,
       avg(((p_won > 0.5) = (actual_class = 2))::INT) AS closed_accuracy
FROM judged_scores GROUP BY ALL
