-- uses: clean_order_lines
SELECT *, sum(n_lines) OVER (PARTITION BY coordinate)::BIGINT AS coordinate_total
FROM (
    SELECT 'latitude' AS coordinate, city, country, count(*) AS n_lines
    FROM clean_order_lines WHERE latitude IS NULL GROUP BY ALL
    UNION ALL
    SELECT 'longitude', city, country, count(*) FROM clean_order_lines WHERE longitude IS NULL GROUP BY ALL
)
