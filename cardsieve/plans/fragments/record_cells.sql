-- Every CSV record with the list of its unquoted cells; an empty cell is null.
SELECT line_id, dataset, file_name, list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
    lambda cell: nullif(CASE WHEN starts_with(cell, '"')
        THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE cell END, '')
) AS cells
FROM card_csv_lines
WHERE line_no > 1 AND {{stripped line}} <> ''
