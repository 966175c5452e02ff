SELECT * FROM {{parse_service_logs}} WHERE service = 'producer' AND kind = 'transaction'
