-- uses: holdout_bins
SELECT model_name, bin_no, bin_hi, n_rows, expected_profit FROM holdout_bins WHERE sized
