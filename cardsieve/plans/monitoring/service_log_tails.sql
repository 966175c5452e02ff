SELECT service, (row_number() OVER (PARTITION BY service ORDER BY line_id DESC))::INTEGER AS place,
    line_id, message, kind
FROM {{parse_service_logs}}
QUALIFY place <= 80
