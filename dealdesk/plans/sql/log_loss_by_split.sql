-- uses: judged_scores
SELECT model_name, split_name, count(*) AS n_rows, avg(loss) AS log_loss,
       avg(-ln(least(greatest(if(actual_class = 2, p_won, 1 - p_won), 1e-15), 1 - 1e-15))) AS closed_log_loss
FROM judged_scores GROUP BY ALL
