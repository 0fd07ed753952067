-- uses: labelled_deals, feature_values, indicator_values
SELECT *, n_nonzero / nullif(n_rows * n_columns, 0) AS density, 1 - density AS sparsity
FROM (
    SELECT count(*) AS n_rows, 8 + (SELECT count(DISTINCT feature) FROM indicator_values) AS n_columns,
           3 * count(*) + (SELECT count(*) FROM feature_values WHERE in_linear_model AND abs(z) > 1e-12) AS n_nonzero
    FROM labelled_deals
)
