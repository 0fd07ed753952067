-- uses: status_scores, scenario_sweep
WITH stressed AS (
    SELECT deal_id, deal_size * exp(2) AS deal_size,
           [scores[k] + per_discount[k] * (50 - discount_pct_clipped) + per_log_size[k] * 2 FOR k IN [1, 2, 3]] AS s
    FROM status_scores
), margins AS (
    SELECT deal_id, min(profit_margin) AS sweep_min_margin, max(profit_margin) AS sweep_max_margin
    FROM scenario_sweep GROUP BY deal_id
)
SELECT deal_id, p[1] AS p_lost, p[2] AS p_pending, p[3] AS p_won, deal_size,
       (p_won + 0.4e0 * p_pending) * deal_size AS expected_profit,
       expected_profit / nullif(deal_size, 0) * 100 AS profit_margin, sweep_min_margin, sweep_max_margin
FROM (SELECT *, [1 / list_sum([exp(other - own) FOR other IN s]) FOR own IN s] AS p FROM stressed)
JOIN margins USING (deal_id)
