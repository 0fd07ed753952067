-- uses: status_scores
WITH batched AS (
    SELECT x, status_class, (row_number() OVER (ORDER BY deal_id) - 1) // 64 AS batch_id,
           [1 / list_sum([exp(other - own) FOR other IN scores]) FOR own IN scores] AS p
    FROM status_scores WHERE status_class IS NOT NULL
), components AS (
    SELECT batch_id, sum((p[class_id + 1] - (status_class = class_id)::INT) * coalesce(x[feature], 0)) AS component
    FROM batched, model_terms WHERE model_name = 'status' AND class_id IN (0, 1, 2)
    GROUP BY batch_id, class_id, feature
)
SELECT batch_id, n_rows, sqrt(coalesce(sum(component * component), 0)) AS grad_norm_sum,
       grad_norm_sum / n_rows AS grad_norm_mean
FROM (SELECT batch_id, count(*)::INT AS n_rows FROM batched GROUP BY batch_id) LEFT JOIN components USING (batch_id)
GROUP BY batch_id, n_rows
