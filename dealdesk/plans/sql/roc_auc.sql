-- uses: judged_scores
-- The rank-sum formula, with tied scores sharing their mean rank.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, split_name ORDER BY p_won)
              + (count(*) OVER (PARTITION BY model_name, split_name, p_won) - 1) / 2 AS mean_rank
    FROM judged_scores
)
SELECT model_name, split_name, count(*) FILTER (actual_class = 2) AS n_positive, count(*) - n_positive AS n_negative,
       (sum(mean_rank) FILTER (actual_class = 2) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY model_name, split_name
