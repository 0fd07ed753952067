-- uses: discount_curves
SELECT context_id, discount AS best_discount, p_close, expected_revenue
FROM discount_curves QUALIFY row_number() OVER (PARTITION BY context_id ORDER BY expected_revenue DESC, discount) = 1
