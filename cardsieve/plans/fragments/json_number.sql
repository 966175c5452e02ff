CASE WHEN json_type(@) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (@)::DOUBLE END
