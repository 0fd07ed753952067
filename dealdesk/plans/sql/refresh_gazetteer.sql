WITH answers AS (
    SELECT city, state, country, count(*) AS n_replies,
           arg_max([latitude, longitude], (replied_at, reply_id))
               FILTER (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) AS best
    FROM geocode_replies GROUP BY ALL
)
SELECT coalesce(g.city, a.city) AS city, coalesce(g.state, a.state) AS state, coalesce(g.country, a.country) AS country,
       coalesce(best[1], g.latitude) AS latitude, coalesce(best[2], g.longitude) AS longitude,
       CASE WHEN listed IS NULL THEN 'inserted' WHEN best IS NULL THEN 'kept' ELSE 'updated' END AS change_kind,
       coalesce(n_replies, 0) AS n_replies
FROM (SELECT *, true AS listed FROM gazetteer) g
FULL JOIN answers a ON (g.city, g.state, g.country) IS NOT DISTINCT FROM (a.city, a.state, a.country)
