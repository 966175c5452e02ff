SELECT line_id, line FROM service_logs
WHERE service = 'producer' AND contains(lower(line), '[fraud]')
