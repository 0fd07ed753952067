SELECT deal_id, row_number() OVER (ORDER BY deal_id)::INT AS row_no, orderdate, productline, quantityordered,
       priceeach, msrp, status
FROM deals ORDER BY deal_id LIMIT 5
