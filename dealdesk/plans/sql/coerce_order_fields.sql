-- uses: parsed_texts
SELECT ordernumber, orderlinenumber,
       (SELECT as_int FROM parsed_texts WHERE text = l.quantityordered) AS quantityordered,
       (SELECT as_number FROM parsed_texts WHERE text = l.priceeach) AS priceeach,
       (SELECT as_number FROM parsed_texts WHERE text = l.msrp) AS msrp,
       (SELECT as_number FROM parsed_texts WHERE text = l.salesamount) AS salesamount,
       (SELECT as_time FROM parsed_texts WHERE text = l.orderdate) AS orderdate
FROM raw_order_lines l
