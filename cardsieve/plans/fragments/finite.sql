CASE WHEN isfinite(@) THEN @ END
