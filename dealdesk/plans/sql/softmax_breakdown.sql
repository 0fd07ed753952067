-- uses: status_scores
SELECT *, odds / sum(odds) OVER (PARTITION BY deal_id) AS probability
FROM (
    SELECT deal_id, k::INT AS class_id, scores[k + 1] AS score, exp(score - list_max(scores)) AS odds
    FROM status_scores, range(3) classes(k) WHERE deal_id IS NOT NULL
)
