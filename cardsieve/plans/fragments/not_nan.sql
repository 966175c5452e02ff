CASE WHEN NOT isnan(@) THEN @ END
