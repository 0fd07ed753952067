-- uses: judged_scores
SELECT *, sum(n_rows) OVER (PARTITION BY model_name, split_name, actual_class)::BIGINT AS actual_total,
       sum(n_rows) OVER (PARTITION BY model_name, split_name, predicted_class)::BIGINT AS predicted_total
FROM (
    SELECT model_name, split_name, a::INT AS actual_class, p::INT AS predicted_class,
           count(*) FILTER (s.actual_class = a AND s.predicted_class = p) AS n_rows
    FROM judged_scores s, range(3) actual(a), range(3) predicted(p) GROUP BY ALL
)
