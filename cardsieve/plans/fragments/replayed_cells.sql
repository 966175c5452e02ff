-- The held-out records: their 21 cells as written, stripped, and read as numbers.
SELECT line_id, cells,
    list_transform(range(1, 22), lambda i: coalesce({{stripped cells[i]}}, '')) AS texts,
    list_transform(texts, lambda cell: coalesce({{decimal_number cell}}, 0)) AS numbers,
    lower(texts[21]) IN ('1', 'true', 'yes') AS says_fraud
FROM {{record_cells}}
WHERE dataset = 'test'
