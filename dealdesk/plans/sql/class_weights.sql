-- uses: labelled_deals
SELECT status_class, count(*) AS n_deals, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
FROM labelled_deals GROUP BY status_class
