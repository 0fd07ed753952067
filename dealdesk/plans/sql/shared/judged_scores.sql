SELECT *,
       CASE greatest(p_lost, p_pending, p_won) WHEN p_lost THEN 0 WHEN p_pending THEN 1 ELSE 2 END AS predicted_class,
       -ln(least(greatest([p_lost, p_pending, p_won][actual_class + 1], 1e-15), 1 - 1e-15)) AS loss
FROM score_log
WHERE actual_class IN (0, 1, 2) AND p_lost BETWEEN 0 AND 1 AND p_pending BETWEEN 0 AND 1 AND p_won BETWEEN 0 AND 1
