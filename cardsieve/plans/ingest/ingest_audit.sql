SELECT dataset, file_name, count(line_id) AS raw_records,
    count(*) FILTER (copy_no > 1) AS duplicate_records,
    count(*) FILTER (copy_no = 1 AND NOT complete) AS missing_value_records,
    count(*) FILTER (copy_no = 1 AND complete) AS kept_records,
    count(*) FILTER (ragged) AS ragged_records
FROM (SELECT DISTINCT dataset, file_name FROM card_csv_lines)
    LEFT JOIN {{judged_records}} USING (dataset, file_name)
GROUP BY dataset, file_name
