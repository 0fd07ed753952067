-- uses: priced_deals
SELECT productline, unnest(['median', 'mean']) AS center, count(*) AS n_deals,
       unnest([trunc(median(quantityordered)), avg(quantityordered)]) AS quantityordered,
       unnest([median(msrp), avg(msrp)]) AS msrp, unnest([median(priceeach), avg(priceeach)]) AS priceeach,
       mode(month_id ORDER BY month_id) AS month_id, mode(year_id ORDER BY year_id) AS year_id
FROM priced_deals GROUP BY productline
