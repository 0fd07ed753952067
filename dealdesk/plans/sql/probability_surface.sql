-- uses: status_grids
SELECT x_no, y_no, log_deal_size, discount_pct_clipped, p[3] AS p_won FROM status_grids WHERE points = 80
