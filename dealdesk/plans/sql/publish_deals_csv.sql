SELECT * REPLACE (if(isnan(priceeach), NULL, priceeach) AS priceeach, if(isnan(msrp), NULL, msrp) AS msrp,
                  if(status IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL'), NULL, status) AS status,
                  if(productline IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL'), NULL, productline) AS productline,
                  if(productcode IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL'), NULL, productcode) AS productcode,
                  if(customername IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL'), NULL, customername) AS customername,
                  if(country IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL'), NULL, country) AS country)
FROM deals
