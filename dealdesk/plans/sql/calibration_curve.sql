-- uses: judged_scores
SELECT model_name, split_name, class_id, len(list_filter(range(1, 10), lambda i: i / 10 < p))::INT AS bin_no,
       count(*) AS n_rows, avg(p) AS mean_predicted, avg((actual_class = class_id)::INT) AS observed_rate
FROM (SELECT *, unnest([0, 1, 2]) AS class_id, unnest([p_lost, p_pending, p_won]) AS p FROM judged_scores)
GROUP BY ALL
