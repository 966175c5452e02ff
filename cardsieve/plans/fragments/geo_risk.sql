CASE WHEN abs(@) > 60 THEN 2e0 WHEN abs(@) > 40 THEN 1e0 ELSE 0.5e0 END
