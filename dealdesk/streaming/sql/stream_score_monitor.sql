-- uses: judged_scores
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_date, count(*) AS n_rows,
       avg((predicted_class = actual_class)::INT) AS accuracy, avg(loss) AS log_loss,
       avg(greatest(p_lost, p_pending, p_won)) AS mean_top_p
FROM (SELECT DISTINCT * FROM judged_scores) GROUP BY ALL
