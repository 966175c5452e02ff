-- The text as JSON if it is a valid object, else null.
CASE WHEN json_valid(@) THEN CASE WHEN json_type(@) = 'OBJECT' THEN @::JSON END END
