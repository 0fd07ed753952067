-- uses: status_grids
SELECT x_no, y_no, log_deal_size, discount_pct_clipped, list_position(p, list_max(p)) - 1 AS predicted_class
FROM status_grids WHERE points = 200
