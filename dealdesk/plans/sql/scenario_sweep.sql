-- uses: status_scores
WITH swept AS (
    SELECT deal_id, discount::INT AS discount, deal_size,
           [scores[k] + per_discount[k] * (discount - discount_pct_clipped) FOR k IN [1, 2, 3]] AS s
    FROM status_scores, range(-5, 41, 5) grid(discount) WHERE deal_id IS NOT NULL
), valued AS (
    SELECT deal_id, discount, p[1] AS p_lost, p[2] AS p_pending, p[3] AS p_won,
           (p_won + 0.4e0 * p_pending) * deal_size AS expected_profit,
           expected_profit / nullif(deal_size, 0) * 100 AS profit_margin, (discount + 5) // 10 AS bin_no
    FROM (SELECT *, [1 / list_sum([exp(other - own) FOR other IN s]) FOR own IN s] AS p FROM swept)
)
SELECT *, avg(expected_profit) OVER (PARTITION BY deal_id, bin_no) AS bin_profit FROM valued
