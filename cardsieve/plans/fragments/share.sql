-- The argument is a division; without a denominator it gives 0.
CASE WHEN isfinite(@) THEN @ ELSE 0e0 END
