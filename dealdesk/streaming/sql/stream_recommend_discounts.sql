-- uses: recommend_discounts
SELECT context_id, requested_at, best_discount IS NOT NULL AS is_valid, best_discount, p_close, expected_revenue
FROM deal_contexts LEFT JOIN recommend_discounts USING (context_id)
