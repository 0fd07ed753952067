-- uses: status_scores
SELECT deal_id, p[1] AS p_lost, p[2] AS p_pending, p[3] AS p_won, list_position(p, list_max(p)) - 1 AS predicted_class,
       deal_size, (p_won + 0.4e0 * p_pending) * deal_size AS expected_profit,
       expected_profit / nullif(deal_size, 0) * 100 AS profit_margin
FROM (SELECT *, [1 / list_sum([exp(other - own) FOR other IN scores]) FOR own IN scores] AS p FROM status_scores)
WHERE deal_id IS NOT NULL
