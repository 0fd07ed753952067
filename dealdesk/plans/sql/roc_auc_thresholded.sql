-- uses: judged_scores
WITH thresholds AS (
    SELECT i::INT AS threshold_no, CASE i WHEN 0 THEN -1e-7 WHEN 199 THEN 1 + 1e-7 ELSE i / 199 END AS threshold
    FROM range(200) numbers(i)
), points AS (
    SELECT model_name, split_name, threshold_no, threshold,
           count(*) FILTER (p_won > threshold AND actual_class = 2) AS true_positives,
           count(*) FILTER (p_won > threshold AND actual_class <> 2) AS false_positives,
           true_positives / nullif(count(*) FILTER (actual_class = 2), 0) AS tpr,
           false_positives / nullif(count(*) FILTER (actual_class <> 2), 0) AS fpr
    FROM judged_scores, thresholds GROUP BY model_name, split_name, threshold_no, threshold
), strips AS (
    SELECT *, (fpr - lead(fpr) OVER curve) * (tpr + lead(tpr) OVER curve) / 2 AS area
    FROM points WINDOW curve AS (PARTITION BY model_name, split_name ORDER BY threshold_no)
)
SELECT * EXCLUDE (area), sum(area) OVER (PARTITION BY model_name, split_name) AS auc FROM strips
