-- uses: placed_lines
SELECT ordernumber, orderlinenumber, l.city, l.state, l.country, listed IS NOT NULL AS is_known,
       if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude
FROM placed_lines l
LEFT JOIN (SELECT *, true AS listed FROM gazetteer) g
       ON (g.city, g.state, g.country) IS NOT DISTINCT FROM (l.city, l.state, l.country)
