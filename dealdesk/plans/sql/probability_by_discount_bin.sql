-- uses: holdout_bins
SELECT model_name, bin_no, bin_lo, bin_hi, n_rows, p_lost, p_pending, p_won FROM holdout_bins WHERE NOT sized
