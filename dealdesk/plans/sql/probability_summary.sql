SELECT model_name, split_name, count(*) AS n_rows, count(*) - count(p) AS n_unscored,
       min(list_min(p)) AS min_p, max(list_max(p)) AS max_p, avg(p[1]) AS mean_lost, avg(p[2]) AS mean_pending,
       avg(p[3]) AS mean_won, avg(list_max(p)) AS mean_top_p, round(max(abs(p[1] + p[2] + p[3] - 1)), 9) AS max_sum_gap
FROM (
    SELECT *, if(isfinite(p_lost) AND isfinite(p_pending) AND isfinite(p_won), [p_lost, p_pending, p_won], NULL) AS p
    FROM score_log
)
GROUP BY ALL
