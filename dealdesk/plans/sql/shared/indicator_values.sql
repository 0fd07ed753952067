-- uses: labelled_deals
-- The three indicators that each labelled deal sets.
SELECT deal_id, unnest([1, 2, 3]) AS block,
       unnest(['productline_' || productline, 'year_id_' || year_id, 'qtr_id_' || qtr_id]) AS feature
FROM labelled_deals
