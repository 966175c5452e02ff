WITH kept AS (
    SELECT line_id, service, {{stripped line}} AS text FROM service_logs
    WHERE text <> '' AND NOT contains(text, 'No such container')
        AND NOT contains(text, 'Error response')
), parts AS (
    SELECT line_id, service, regexp_extract(text, '^[^\t-\r\x1c-\x1f\x85\p{Z}]*') AS word,
        CASE WHEN ends_with(word, 'Z') AND word <> text THEN word END AS stamp,
        substr(text, coalesce(length(stamp), 0) + 1) AS rest
    FROM kept
), matched AS (
    SELECT line_id, service, stamp, {{stripped rest}} AS message, regexp_extract(message,
        '\[Producer\] Sent \[(FRAUD|legit)\] transaction ([A-Za-z0-9-]+) — \$([0-9.]+)',
        ['label', 'id', 'amount']) AS sent
    FROM parts
)
SELECT line_id, service, stamp, message,
    CASE WHEN sent.label <> '' THEN 'transaction' ELSE 'log' END AS kind,
    nullif(sent.label, '') AS label, nullif(sent.id, '') AS transaction_id,
    {{decimal_number sent.amount}} AS amount
FROM matched
