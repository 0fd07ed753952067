-- uses: trimmed_deals
WITH checked AS (
    SELECT *, nullif(concat_ws(',', if(month_id IS NULL, 'month_id', NULL), if(isfinite(msrp), NULL, 'msrp'),
                               if(isfinite(priceeach), NULL, 'priceeach'), if(productline <> '', NULL, 'productline'),
                               if(qtr_id IS NULL, 'qtr_id', NULL), if(quantityordered IS NULL, 'quantityordered', NULL),
                               if(year_id IS NULL, 'year_id', NULL)), '') AS missing_columns
    FROM trimmed_deals
)
SELECT deal_id,
       CASE WHEN missing_columns IS NOT NULL THEN 'incomplete' WHEN msrp <= 0 OR priceeach <= 0 THEN 'bad_price'
            WHEN quantityordered < 0 THEN 'negative_quantity' WHEN status_class IS NULL THEN 'unknown_status'
       END AS reason,
       missing_columns
FROM checked WHERE reason IS NOT NULL
