SELECT * EXCLUDE (file_name, ragged, copy_no, complete)
FROM {{judged_records}}
WHERE copy_no = 1 AND complete
