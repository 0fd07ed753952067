-- uses: indicator_values
SELECT feature, count(*) AS n_ones, row_number() OVER (ORDER BY count(*) DESC, feature)::INT AS frequency_rank
FROM indicator_values GROUP BY feature QUALIFY frequency_rank <= 20
