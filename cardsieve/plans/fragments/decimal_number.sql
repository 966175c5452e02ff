CASE WHEN regexp_full_match(@, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(TRY_CAST(trim(@) AS DOUBLE))
THEN TRY_CAST(trim(@) AS DOUBLE) END
