SELECT (row_number() OVER (ORDER BY line_id DESC))::INTEGER AS place, line_id, stamp, label,
    transaction_id, amount
FROM {{sent_lines}}
QUALIFY place <= 50
