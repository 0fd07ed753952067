WITH filled AS (
    SELECT count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(priceeach), NULL, priceeach) AS priceeach, if(isnan(msrp), NULL, msrp) AS msrp)
          FROM deals)
)
SELECT column_name,
       map {'BIGINT': 'bigint', 'INTEGER': 'int', 'DOUBLE': 'double', 'VARCHAR': 'string',
            'TIMESTAMP': 'timestamp_ntz'}[column_type] AS data_type,
       n_rows, n_filled, n_rows - n_filled AS n_missing, n_missing / nullif(n_rows, 0) AS missing_fraction,
       row_number() OVER (ORDER BY n_filled, column_name)::INT AS missing_rank
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_filled)
JOIN (DESCRIBE deals) USING (column_name)
