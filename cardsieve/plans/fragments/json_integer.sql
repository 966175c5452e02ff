CASE WHEN json_type(@) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((@) AS BIGINT) END
