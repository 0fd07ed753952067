-- uses: clean_order_lines
SELECT * FROM clean_order_lines
