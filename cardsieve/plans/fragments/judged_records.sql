-- Every typed CSV record with its place among the copies of its transaction.
SELECT *, row_number() OVER (PARTITION BY dataset, trans_num ORDER BY line_id) AS copy_no,
    count(*) OVER (PARTITION BY dataset, trans_num) AS copies,
    amt IS NOT NULL AND trans_date_trans_time IS NOT NULL AS complete
FROM (
    SELECT line_id, dataset, {{whole_number cells[1]}} AS row_id,
        cells[2] AS trans_date_trans_time, cells[3] AS cc_num, cells[4] AS merchant,
        cells[5] AS category, {{decimal_number cells[6]}} AS amt, cells[7] AS "first",
        cells[8] AS "last", cells[9] AS gender, cells[10] AS city, cells[11] AS state,
        cells[12] AS zip, {{decimal_number cells[13]}} AS lat, {{decimal_number cells[14]}} AS long,
        {{whole_number cells[15]}} AS city_pop, cells[16] AS dob, cells[17] AS trans_num,
        {{whole_number cells[18]}} AS unix_time, {{decimal_number cells[19]}} AS merch_lat,
        {{decimal_number cells[20]}} AS merch_long,
        TRY_CAST({{whole_number cells[21]}} AS INTEGER) AS is_fraud,
        file_name, len(cells) <> 21 AS ragged
    FROM {{record_cells}}
)
