-- uses: placed_lines
SELECT city, state, country, concat_ws(', ', city, state, country) AS lookup_text,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at, count(*) AS n_lines
FROM placed_lines l
ANTI JOIN gazetteer g ON (g.city, g.state, g.country) IS NOT DISTINCT FROM (l.city, l.state, l.country)
WHERE city IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
