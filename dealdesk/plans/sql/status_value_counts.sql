-- uses: priced_deals
SELECT status, count(*) AS n_deals, status_class, sum(count(*)) OVER (PARTITION BY status_class)::BIGINT AS class_deals,
       row_number() OVER (ORDER BY count(*) DESC, status NULLS LAST)::INT AS frequency_rank
FROM priced_deals GROUP BY status, status_class
